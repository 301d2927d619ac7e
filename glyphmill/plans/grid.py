"""Jobs over a delivered alpha grid, one function per report.

Each job takes ``(spark, folder)``: the folder holds the input tables as Parquet
(``alpha_grid`` and ``style_variants``). The shared steps are: drop exact repeats
and keep valid images (:mod:`glyphmill.operators.validate`), pack each image into
bit words and fill its outside (:mod:`glyphmill.operators.mask`). Reports that
need no per-pixel rows read only the one-row-per-image mask table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.operators import counts, encode, gaps, mask, paint, regions, resize, sheets, validate
from glyphmill.operators.groups import identical_cursor_groups as group_identical
from glyphmill.plans import builds
from glyphmill.sources import tables
from glyphmill.sources.assets import check_assets
from glyphmill.sources.assets import write_assets as write_asset_files
from glyphmill.session import fresh_path


def _grid(spark: SparkSession, folder: str) -> DataFrame:
    return tables.alpha_grid(spark, folder)


def _masks(spark: SparkSession, folder: str) -> DataFrame:
    """Masks of the valid images, checked and packed in one scan of the grid."""
    return mask.delivered_masks(_grid(spark, folder))


def _masked(spark: SparkSession, folder: str) -> DataFrame:
    """The pixels of the valid images, with ``outside``."""
    return mask.delivered_pixels(_grid(spark, folder))


def _variants(spark: SparkSession, folder: str) -> DataFrame:
    return tables.style_variants(spark, folder)


def validate_alpha_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery checks per image; the rows of invalid images are stored apart from the usable grid."""
    return quarantine_alpha_grid(spark, folder)


def quarantine_alpha_grid(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store every distinct grid row with its image's checks, split by ``valid``, and return the report.

    ``out_dir/rows/valid=true`` is the usable grid and ``valid=false`` the quarantined
    rows. The grid is packed into one row per image. Images that came with each pixel once are checked and
    written from that row; only the delivered rows of the others are shuffled.
    """
    out_dir = out_dir or fresh_path(spark, "grid-split")
    grid = _grid(spark, folder)
    images = builds.persist(mask.delivered_images(grid, planes=True).where("image_id IS NOT NULL"), "delivered-images")
    plain = images.where("plain")
    others = builds.persist(images.where("NOT plain").select("image_id"), "other-images")
    rows = validate.distinct_grid_rows(validate.rows_of(grid, others))
    checked = builds.persist(validate.grid_report(validate.rows_of(grid, others), rows), "other-reports")
    plain.select("image_id", *validate.plain_checks()).unionByName(checked).write.mode("overwrite").parquet(f"{out_dir}/report")
    rows.join(checked, "image_id").write.mode("overwrite").partitionBy("valid").parquet(f"{out_dir}/rows")
    pixels = mask.unpacked_pixels(plain).withColumn("copies", F.lit(1).cast("long"))
    pixels.select("*", *validate.plain_checks()).drop("valid").write.mode("append").parquet(f"{out_dir}/rows/valid=true")
    return spark.read.parquet(f"{out_dir}/report")


def outside_mask(spark: SparkSession, folder: str) -> DataFrame:
    return _masked(spark, folder).select("image_id", "width", "height", "x", "y", "alpha", "outside")


def enclosed_pixels(spark: SparkSession, folder: str) -> DataFrame:
    return mask.enclosed_pixels(_masks(spark, folder))


def expand_variants(spark: SparkSession, folder: str) -> DataFrame:
    return paint.expand_variants(_masked(spark, folder), _variants(spark, folder))


def classify_pixels(spark: SparkSession, folder: str) -> DataFrame:
    return paint.classify_pixels(_masked(spark, folder), _variants(spark, folder))


def hotspot_pixels(spark: SparkSession, folder: str) -> DataFrame:
    x, y = counts.HOTSPOT
    spots = _grid(spark, folder).where((F.col("x") == x) & (F.col("y") == y)).distinct()
    return paint.hotspot_pixels(mask.outside_mask(spots, _masks(spark, folder)), _variants(spark, folder))


def opaque_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.opaque_counts(_masks(spark, folder), _variants(spark, folder))


def pixel_class_totals(spark: SparkSession, folder: str) -> DataFrame:
    return counts.pixel_class_totals(_masks(spark, folder))


def variant_colour_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.variant_colour_counts(_masks(spark, folder), _variants(spark, folder))


def leaky_outlines(spark: SparkSession, folder: str) -> DataFrame:
    return counts.leaky_outlines(_masks(spark, folder))


def close_outline_gaps(
    spark: SparkSession, folder: str, out_dir: str | None = None, redraw_dir: str | None = None
) -> DataFrame:
    """The cursors and icons of leaky drawings with their outline closed, as rows and as files below ``out_dir``.

    The table ``redraw_dir`` names the leaky drawings that can't be closed, to be redrawn.
    """
    images = resize.delivered_cursor_images(mask.checked_images(_grid(spark, folder), planes=True))
    path = fresh_path(spark, "closed-outlines")
    gaps.close_gaps(counts.leaky_masks(mask.word_masks(images))).write.parquet(path)
    closed = spark.read.parquet(path)
    closed.where("gap = 0").select("image_id").write.mode("overwrite").parquet(redraw_dir or fresh_path(spark, "redraw"))
    more = ["gap", "filled"]
    bitmaps = encode.encode_bitmaps(closed.where("gap > 0"), _variants(spark, folder), more)
    files = encode.encode_containers(bitmaps, more=more)
    write_asset_files(files, out_dir or fresh_path(spark, "closed-files"))
    return files.select("image_id", "variant", "format", *more, "file_name", "content")


def degenerate_cursors(spark: SparkSession, folder: str) -> DataFrame:
    return counts.degenerate_cursors(_masks(spark, folder))


def alpha_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return counts.alpha_histogram(_masked(spark, folder))


def set_fill_summary(spark: SparkSession, folder: str) -> DataFrame:
    return counts.set_fill_summary(_grid(spark, folder), _masks(spark, folder))


def opaque_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return counts.opaque_count_quantiles(_masks(spark, folder))


def distinct_shape_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return counts.distinct_shape_estimate(_masks(spark, folder))


def hotspot_transparent_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Cursors whose hotspot is transparent, with the nearest opaque pixel per style."""
    return counts.hotspot_transparent_cursors(_masks(spark, folder), _variants(spark, folder))


def transparent_regions(spark: SparkSession, folder: str) -> DataFrame:
    return regions.transparent_regions(_masks(spark, folder))


def identical_cursor_groups(spark: SparkSession, folder: str) -> DataFrame:
    return group_identical(_masks(spark, folder), _variants(spark, folder))


def pack_mask_rows(spark: SparkSession, folder: str) -> DataFrame:
    return encode.pack_mask_rows(_masks(spark, folder), _variants(spark, folder))


def encode_bitmaps(spark: SparkSession, folder: str) -> DataFrame:
    return encode.encode_bitmaps(_masks(spark, folder), _variants(spark, folder))


def encode_containers(spark: SparkSession, folder: str) -> DataFrame:
    return encode.encode_containers(encode.encode_bitmaps(_masks(spark, folder), _variants(spark, folder)))


def render_previews(spark: SparkSession, folder: str) -> DataFrame:
    return encode.render_previews(_masks(spark, folder), _variants(spark, folder))


def background_preview_sheets(
    spark: SparkSession, folder: str, out_dir: str | None = None, backgrounds=sheets.BACKGROUNDS
) -> DataFrame:
    """Every valid image in all styles on each background, as rows and as one file per image below ``out_dir``."""
    path = fresh_path(spark, "sheets")
    sheets.background_sheets(_masks(spark, folder), _variants(spark, folder), backgrounds).write.parquet(path)
    found = spark.read.parquet(path)
    files = found.select("image_id", F.lit("backgrounds.png").alias("file_name"), "content")
    write_asset_files(files, out_dir or fresh_path(spark, "sheet-files"))
    return found


def grid_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Containers of every valid cursor-sized image plus previews of every valid image."""
    masks = _masks(spark, folder)
    variants = _variants(spark, folder)
    containers = encode.encode_containers(encode.encode_bitmaps(masks, variants))
    previews = encode.render_previews(masks, variants)
    return containers.select("image_id", "file_name", "content").unionByName(
        previews.select("image_id", "file_name", "content")
    )


def write_assets(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every cursor, icon and preview to its own file; one row per written file."""
    out_dir = out_dir or fresh_path(spark, "grid-assets")
    return write_asset_files(grid_assets(spark, folder), out_dir)


def asset_size_check(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every grid asset, then read the folder back and check each file.

    A fresh folder is used unless one is given, so files of earlier runs are not
    reported as unexpected. One row per file; ``problem`` is NULL when it is good.
    """
    out_dir = out_dir or fresh_path(spark, "grid-assets")
    written = write_asset_files(grid_assets(spark, folder), out_dir)
    return check_assets(spark, out_dir, written)
