"""Per-pixel outputs come from each image's words, without shuffling pixel rows."""

import os

from pyspark.sql import functions as F

from glyphmill.operators import mask, paint, validate
from glyphmill.plans import grid
from glyphmill.sources import tables
from rasters import hand_grid


def test_pixels_are_those_delivered(spark, data_dir):
    for delivered in (hand_grid(spark), tables.alpha_grid(spark, os.path.join(data_dir, "sf0.001"))):
        usable = validate.usable_grid(delivered)
        want = mask.outside_mask(usable, mask.image_masks(usable)).select(*mask.MASKED_COLUMNS)
        got = mask.delivered_pixels(delivered).select(*mask.MASKED_COLUMNS)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0


def test_every_pixel_comes_once_per_style(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    pixels = {(r.image_id, r.x, r.y): r.outside for r in grid.outside_mask(spark, folder).collect()}
    variants = {r.variant: r.silhouette for r in tables.style_variants(spark, folder).collect()}
    rows = grid.expand_variants(spark, folder).collect()
    assert len(rows) == len(pixels) * len(variants)
    assert {(r.image_id, r.x, r.y, r.variant, r.silhouette, r.outside) for r in rows} == {(*p, v, s, o) for p, o in pixels.items() for v, s in variants.items()}


def test_plans_group_words_not_pixels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = grid.classify_pixels(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner, (image_id" not in plan and plan.count("Relation [") == 2  # the grid and the styles, once each
