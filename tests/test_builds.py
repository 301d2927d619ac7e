"""Builds and exports deliver files, not only rows."""

import os

import pytest

from glyphmill.functions import png
from glyphmill.plans import builds
from glyphmill.session import checkpoint_dir

JOBS = [
    builds.build_cursor_assets_quarantined,
    builds.build_cursor_assets_from_rgba,
    builds.export_cursor_containers,
    builds.export_preview_pngs,
]


def files_below(root):
    paths = [os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names]
    return {os.path.relpath(path, root): open(path, "rb").read() for path in paths}


def test_ingested_pixels_are_stored(spark, data_dir):
    area = checkpoint_dir(spark)
    known = set(os.listdir(area))
    grid = builds.ingest_alpha_grid(spark, os.path.join(data_dir, "sf0.001"))
    (table,) = (name for name in set(os.listdir(area)) - known if name.startswith("ingested-alpha-grid-"))
    stored = spark.read.parquet(os.path.join(area, table))
    assert stored.columns == ["image_id", "width", "height", "x", "y", "alpha"]
    assert stored.count() == grid.count() == 1024 * grid.select("image_id").distinct().count() > 0


def test_pixels_do_not_leave_the_decoding_task(spark):
    # A made-up image for the test, far larger than a cursor: 4 MB of pixels, all black.
    content = png.encode_rgba(1000, 1000, bytes([0, 0, 0, 255]) * 1_000_000)
    images = spark.createDataFrame([("large", bytearray(content)), ("bad", bytearray(b"no image"))], "image_id string, content binary")
    good, bad = builds.decodable_images(images)
    (row,) = good.collect()
    assert (row.image_id, row.width, row.height) == ("large", 32, 32)
    assert bytes(row.alpha) == b"\xff" * 1024 and row.strong == [(1 << 32) - 1] * 32
    assert sum(len(v) for v in row if hasattr(v, "__len__")) < 2000
    assert [tuple(r) for r in bad.collect()] == [("bad", "not_png")]
