"""Checks on a delivered pixel grid, and the split into usable and quarantined rows.

A grid arrives as one row per pixel: ``image_id, icon_set, width, height, x, y,
alpha``. Before any mask is computed each image must be a clean dense grid:
exact repeated rows are dropped, and then every position ``0 <= x < width``,
``0 <= y < height`` must be held by exactly one row with alpha in 0..255, with no
row outside the grid and one size for the whole image.

Every step is a partial aggregation: exact copies collapse map-side before the
first exchange, positions and images are merged from partial results, so an
image (or a group of repeated deliveries) holding a large share of all rows
never lands whole in one task. The checks need the exact distinct rows, so the
distinct rows are shuffled once more by position; the per-image results are a
few numbers per image. Jobs over large grids therefore run these checks only on the
images whose packed words don't already show that all is well (:func:`rows_of`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID_COLUMNS = ["image_id", "icon_set", "width", "height", "x", "y", "alpha"]

REPORT_COLUMNS = [
    "image_id",
    "rows",
    "repeated_rows",
    "conflicts",
    "missing",
    "out_of_grid",
    "bad_alpha",
    "sizes",
    "valid",
]


def in_grid() -> Column:
    return (F.col("x") >= 0) & (F.col("x") < F.col("width")) & (F.col("y") >= 0) & (F.col("y") < F.col("height"))


def good_alpha() -> Column:
    return F.col("alpha").isNotNull() & F.col("alpha").between(0, 255)


def distinct_grid_rows(grid: DataFrame) -> DataFrame:
    """Distinct grid rows with ``copies``, the number of times each was delivered.

    The aggregation is partial, so copies are counted map-side before the shuffle;
    grouping treats NULL alpha values as equal, so repeated NULL rows collapse too.
    """
    return grid.select(*GRID_COLUMNS).groupBy(*GRID_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def grid_report(grid: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """One row per image_id with the delivery checks and the ``valid`` flag.

    ``missing`` counts the positions of the image's grid held by no row; when an
    image carries more than one size the largest width and height span the grid.
    """
    rows = distinct_grid_rows(grid) if rows is None else rows
    positions = rows.groupBy("image_id", "x", "y").agg(
        F.count(F.lit(1)).alias("held"),
        F.sum("copies").alias("delivered"),
        F.max(in_grid()).alias("in_grid"),
        F.sum((~in_grid()).cast("long")).alias("outside_rows"),
        F.sum((~good_alpha()).cast("long")).alias("bad_rows"),
    )
    per_image = positions.groupBy("image_id").agg(
        F.sum("delivered").alias("rows"),
        (F.sum("delivered") - F.sum("held")).alias("repeated_rows"),
        F.count_if(F.col("held") > 1).alias("conflicts"),
        F.count_if(F.col("in_grid")).alias("held_in_grid"),
        F.sum("outside_rows").alias("out_of_grid"),
        F.sum("bad_rows").alias("bad_alpha"),
    )
    # Sizes come from the raw grid, not the repartitioned rows: partial aggregation
    # then shrinks this side to about one row per image and task before its shuffle.
    sizes = grid.groupBy("image_id").agg(
        F.count_distinct("width", "height").alias("sizes"),
        F.max("width").cast("long").alias("grid_width"),
        F.max("height").cast("long").alias("grid_height"),
    )
    report = per_image.join(sizes, "image_id").withColumn(
        "missing",
        F.greatest(F.col("grid_width") * F.col("grid_height") - F.col("held_in_grid"), F.lit(0)).cast("long"),
    )
    valid = (
        (F.col("conflicts") == 0)
        & (F.col("missing") == 0)
        & (F.col("out_of_grid") == 0)
        & (F.col("bad_alpha") == 0)
        & (F.col("sizes") == 1)
    )
    return report.withColumn("valid", valid).select(
        "image_id",
        F.col("rows").cast("long"),
        F.col("repeated_rows").cast("long"),
        F.col("conflicts").cast("long"),
        "missing",
        F.col("out_of_grid").cast("long"),
        F.col("bad_alpha").cast("long"),
        F.col("sizes").cast("long"),
        "valid",
    )


def rows_of(grid: DataFrame, images: DataFrame) -> DataFrame:
    """The delivered rows of ``images`` (image_id)."""
    return grid.join(images, "image_id", "left_semi")


def plain_checks() -> list[Column]:
    """The checks of :func:`grid_report` for an image that came with each pixel of its grid once."""
    known = {"rows": F.col("width").cast("long") * F.col("height"), "sizes": F.lit(1).cast("long"), "valid": F.lit(True)}
    return [known.get(c, F.lit(0).cast("long")).alias(c) for c in REPORT_COLUMNS[1:]]


def split_grid(grid: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``(usable, quarantined, report)``.

    ``usable`` holds the distinct rows of valid images, exactly one per pixel.
    ``quarantined`` holds the delivered rows of invalid images with their checks,
    so they can be stored apart and fixed at the source.
    """
    rows = distinct_grid_rows(grid)
    report = grid_report(grid, rows)
    valid_ids = valid_images(report)
    usable = rows.join(valid_ids, "image_id").select(*GRID_COLUMNS)
    quarantined = rows.join(report.filter(~F.col("valid")), "image_id").select(
        *GRID_COLUMNS, "copies", *REPORT_COLUMNS[1:-1]
    )
    return usable, quarantined, report


def valid_images(report: DataFrame) -> DataFrame:
    """The ``image_id`` of every valid image of a report."""
    return report.filter("valid").select("image_id")


def usable_grid(grid: DataFrame) -> DataFrame:
    """Distinct rows of valid images only: the input of every mask job."""
    return split_grid(grid)[0]
