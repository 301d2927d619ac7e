"""Inputs beyond the usual sizes: many paint styles, far-out pixel rows, undecodable files."""

import pytest
from pyspark.sql import functions as F

from glyphmill.operators import counts, mask
from glyphmill.sources import files
from rasters import hand_grid


def test_any_number_of_styles(spark):
    variants = spark.range(65).select(F.concat(F.lit("style-"), "id").alias("variant"), (F.col("id") % 2 == 0).alias("silhouette"))
    masks = mask.image_masks(hand_grid(spark).filter("image_id = 'ring'"))
    assert counts.opaque_counts(masks, variants).select("variant").distinct().count() == 65


def test_far_out_rows_spoil_only_their_image(spark):
    grid = hand_grid(spark).filter("image_id IN ('ring', 'dot', 'nested')")
    far = spark.createDataFrame([("dot", "hand", 130, 5, 3, 2_000_000_000, 0), ("nested", "hand", 2_147_483_647, 2_147_483_647, 7, 2_147_483_646, 0)], "image_id string, icon_set string, width int, height int, x int, y int, alpha int")
    grid = grid.unionByName(far.withColumn("alpha", F.col("alpha").cast("smallint")))
    masks = mask.delivered_masks(grid)
    assert [(r.image_id, r.opaque) for r in masks.collect()] == [("ring", 256)]


def test_decoding_fails_whatever_is_read(spark):
    images = spark.createDataFrame([("a/broken.png", b"not a picture")], "image_id string, content binary")
    for read in (files.decode_images(images), files.decode_images(images).select("image_id")):
        with pytest.raises(Exception, match="a/broken.png"):
            read.count()
