"""Bulk cursor builds from artwork files and from the decoded RGBA feed.

The chain per image is: select the files (base name pattern), decode the PNG to
RGBA, project alpha, resample to 32 x 32 (Lanczos-3, only when the size
differs), fill the outside, class each pixel per paint style, and encode a .cur,
an .ico and a preview PNG. The opaque report line per image and style comes from
the same mask table.

Each file is decoded and resampled in one Python step; its output is written once to
the shared checkpoint folder, which cuts the lineage (a lost executor does not send
the job back to decoding) and lets the assets, the report and the quarantine read the
same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.operators import counts, encode, mask, resize
from glyphmill.operators.paint import with_variants
from glyphmill.sources import files, rgba, tables, versions
from glyphmill.sources.assets import local_folder, write_assets
from glyphmill.session import fresh_path

ASSET_COLUMNS = ["image_id", "variant", "format", "file_name", "content"]


def persist(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_files(assets: DataFrame, out_dir: str | None) -> DataFrame:
    """``assets`` as stored rows, each also written to its own file below ``out_dir``.

    Without ``out_dir`` the files go to a fresh folder of the checkpoint area.
    """
    out_dir = local_folder(out_dir or fresh_path(assets.sparkSession, "asset-files"))  # refused before any work
    assets = persist(assets, "assets")
    write_assets(assets, out_dir)
    return assets


def cursor_grid(decoded: DataFrame) -> DataFrame:
    """A 32 x 32 alpha grid (``image_id, width, height, x, y, alpha``) per decoded image."""
    return image_pixels(resize.cursor_images(decoded))


def image_pixels(images: DataFrame) -> DataFrame:
    """One row per pixel of images at the cursor size."""
    cells = images.select(
        "image_id", "width", "height", "alpha", F.explode(F.expr("sequence(0, width * height - 1)")).alias("p")
    )
    x, y = F.expr("CAST(p % width AS INT)").alias("x"), F.expr("CAST(p DIV width AS INT)").alias("y")
    return cells.select("image_id", "width", "height", x, y, rgba.byte_at("alpha", "p").alias("alpha"))


def cursor_masks(decoded: DataFrame) -> DataFrame:
    """The mask table of decoded images, with no pixel rows in between."""
    return mask.word_masks(resize.cursor_images(decoded))


def cursor_assets(masks: DataFrame, variants: DataFrame) -> DataFrame:
    """The .cur, .ico and preview PNG of every cursor-sized image and style, in one pass."""
    bitmaps = encode.encode_bitmaps(masks, variants)
    containers = encode.encode_containers(bitmaps)
    previews = encode.render_previews(encode.cursor_masks(masks), variants).withColumn("format", F.lit("png"))
    return containers.select(*ASSET_COLUMNS).unionByName(previews.select(*ASSET_COLUMNS))


def listing_images(spark: SparkSession, folder: str, glob: str = "*.png") -> DataFrame:
    return files.select_images(tables.artwork_files(spark, folder), glob, tables.LANDING_ROOT)


def decodable_images(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, quarantine)``: the images at the cursor size, persisted once, and the undecodable files."""
    decoded = persist(files.cursor_files(images), "decoded")
    good = decoded.filter(F.col("reason").isNull()).drop("reason")
    bad = decoded.filter(F.col("reason").isNotNull()).select("image_id", "reason")
    return good, bad


def build_from_decoded(images: DataFrame, variants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(assets, masks)`` for decoded images at the cursor size."""
    masks = mask.word_masks(images)
    return cursor_assets(masks, variants), masks


def build_cursor_assets(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every selected PNG to its cursor, icon and preview per style; fails on a bad file.

    Writes the assets below ``out_dir`` (a folder of the checkpoint area when not
    given) and the report lines as text next to them.
    """
    out_dir = local_folder(out_dir or fresh_path(spark, "cursor-assets"))
    decoded = persist(resize.cursor_images(files.decode_images(listing_images(spark, folder))), "decoded")
    variants = tables.style_variants(spark, folder)
    assets, masks = build_from_decoded(decoded, variants)
    assets = with_files(assets, out_dir)
    counts.opaque_counts(masks, variants).select("summary").write.mode("overwrite").text(f"file://{out_dir}/_report")
    return assets


def build_cursor_assets_quarantined(
    spark: SparkSession, folder: str, out_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """As :func:`build_cursor_assets`, but undecodable files are set aside with a reason.

    Writes the assets below ``out_dir`` (a fresh folder of the checkpoint area when not given).
    """
    out_dir = local_folder(out_dir or fresh_path(spark, "asset-files"))
    return with_files(_quarantined_build(spark, folder, listing_images(spark, folder), quarantine_dir), out_dir)


def build_assets_from_folder(
    spark: SparkSession, root: str, variants: DataFrame, out_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """As :func:`build_cursor_assets_quarantined`, from the ``.png`` files below the folder ``root``.

    The report lines go to ``out_dir/_report`` as text. ``root`` must be mounted by every executor.
    """
    out_dir = local_folder(out_dir or fresh_path(spark, "asset-files"))
    good, bad = decodable_images(files.folder_images(spark, root))
    bad.write.mode("overwrite").parquet(quarantine_dir or fresh_path(spark, "quarantine"))
    assets, masks = build_from_decoded(good, variants)
    assets = with_files(assets, out_dir)
    counts.opaque_counts(masks, variants).select("summary").write.mode("overwrite").text(f"file://{out_dir}/_report")
    return assets


def _quarantined_build(spark, folder, images, quarantine_dir=None) -> DataFrame:
    good, bad = decodable_images(images)
    quarantine_dir = quarantine_dir or fresh_path(spark, "quarantine")
    bad.write.mode("overwrite").parquet(quarantine_dir)
    assets, _ = build_from_decoded(good, tables.style_variants(spark, folder))
    return assets


def export_cursor_containers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The .cur and .ico of every decodable file and style, as rows and as files below ``out_dir``."""
    good, _ = decodable_images(listing_images(spark, folder))
    masks = mask.word_masks(good)
    containers = encode.encode_containers(encode.encode_bitmaps(masks, tables.style_variants(spark, folder)))
    return with_files(containers, out_dir)


def export_preview_pngs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The preview PNG of every decodable file and style, as rows and as files below ``out_dir``."""
    good, _ = decodable_images(listing_images(spark, folder))
    masks = mask.word_masks(good)
    return with_files(encode.render_previews(masks, tables.style_variants(spark, folder)), out_dir)


def opaque_report(spark: SparkSession, folder: str) -> DataFrame:
    """The tool's report line per decodable file and style."""
    good, _ = decodable_images(listing_images(spark, folder))
    masks = mask.word_masks(good)
    return counts.opaque_counts(masks, tables.style_variants(spark, folder))


def ingest_alpha_grid(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Decode and resize every selected file into a dense 32 x 32 alpha table, stored in the checkpoint area."""
    good, bad = decodable_images(listing_images(spark, folder))
    bad.write.mode("overwrite").parquet(quarantine_dir or fresh_path(spark, "ingest-quarantine"))
    return persist(image_pixels(good), "ingested-alpha-grid")


def scan_images(spark: SparkSession, folder: str, glob: str = "*.png") -> DataFrame:
    return listing_images(spark, folder, glob)


def png_headers(spark: SparkSession, folder: str) -> DataFrame:
    return files.png_headers(tables.artwork_files(spark, folder))


def duplicate_source_files(spark: SparkSession, folder: str) -> DataFrame:
    return files.duplicate_source_files(tables.artwork_files(spark, folder))


def undecodable_files(spark: SparkSession, folder: str) -> DataFrame:
    return files.undecodable_files(listing_images(spark, folder))


def decode_images(spark: SparkSession, folder: str) -> DataFrame:
    return files.decode_images(listing_images(spark, folder))


def validate_rgba_images(spark: SparkSession, folder: str, set_aside_dir: str | None = None) -> DataFrame:
    """The status of each image of the feed; rows of images that are not ``ok`` are stored apart."""
    feed = tables.rgba_images(spark, folder)
    status = persist(rgba.feed_status(feed), "rgba-status")
    rgba.set_aside(feed, status).write.mode("overwrite").parquet(set_aside_dir or fresh_path(spark, "rgba-set-aside"))
    return status


def alpha_pixels(spark: SparkSession, folder: str) -> DataFrame:
    return rgba.alpha_pixels(rgba.ok_images(tables.rgba_images(spark, folder)))


def resized_alpha_grid(spark: SparkSession, folder: str) -> DataFrame:
    ok = rgba.ok_images(tables.rgba_images(spark, folder))
    return cursor_grid(ok).select("image_id", "width", "height", "x", "y", "alpha")


def resize_images(spark: SparkSession, folder: str) -> DataFrame:
    ok = rgba.ok_images(tables.rgba_images(spark, folder))
    same = ok.filter((F.col("width") == resize.SIZE) & (F.col("height") == resize.SIZE)).select(
        "image_id", "width", "height", "rgba"
    )
    other = ok.filter((F.col("width") != resize.SIZE) | (F.col("height") != resize.SIZE))
    resized = resize.alpha_to_rgba(resize.cursor_images(other))
    return same.unionByName(resized)


def build_cursor_assets_from_rgba(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Cursors, icons and previews for every ``ok`` image of the decoded RGBA feed.

    Writes the assets below ``out_dir`` (a fresh folder of the checkpoint area when not given).
    """
    feed = tables.rgba_images(spark, folder)
    rgba.set_aside(feed).write.parquet(fresh_path(spark, "rgba-set-aside"))
    assets, _ = build_from_decoded(resize.cursor_images(rgba.ok_images(feed)), tables.style_variants(spark, folder))
    return with_files(assets, out_dir)


def incremental_asset_rebuild(
    spark: SparkSession, folder: str, cutoff: str, table_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Rebuild assets of files changed after ``cutoff`` and upsert them into a table.

    The asset table is a folder of versions; each run writes the merged rows as a
    new version and never rewrites the one it reads, so a failed run leaves the
    previous version intact. Returns the rebuilt rows.
    """
    listing = tables.artwork_files(spark, folder).filter(F.col("modified_at") > F.to_timestamp(F.lit(cutoff)))
    images = files.select_images(listing, "*.png", tables.LANDING_ROOT)
    rebuilt = persist(_quarantined_build(spark, folder, images, quarantine_dir), "assets")
    merged = upsert_assets(spark, table_dir, rebuilt)
    return merged[0]


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """The newest committed version of the asset table, from its version log."""
    log = f"{table_dir}/_log"
    return spark.read.parquet(log).agg(F.max("version")).first()[0] if versions.exists(spark, log) else None


def current_assets(spark: SparkSession, table_dir: str) -> DataFrame | None:
    version = latest_version(spark, table_dir)
    if version is None:
        return None
    return spark.read.parquet(f"{table_dir}/version-{version:06d}")


def upsert_assets(spark: SparkSession, table_dir: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace rows with the same (image_id, variant, format) and add the rest.

    The merged rows are written as a new version folder first; only then is the
    version appended to the log, so readers never see a half-written version.
    """
    version = latest_version(spark, table_dir)
    existing = None if version is None else spark.read.parquet(f"{table_dir}/version-{version:06d}")
    keys = ["image_id", "variant", "format"]
    if existing is None:
        merged = rows
    else:
        kept = existing.join(rows.select(*keys), keys, "left_anti")
        merged = kept.select(*ASSET_COLUMNS).unionByName(rows.select(*ASSET_COLUMNS))
    number = (version or 0) + 1
    target = f"{table_dir}/version-{number:06d}"
    merged.write.mode("overwrite").parquet(target)
    spark.createDataFrame([(number,)], "version INT").write.mode("append").parquet(f"{table_dir}/_log")
    return rows, spark.read.parquet(target)
