"""One cursor library from all three artwork feeds, with each distinct file stored once.

Files are named by the SHA-256 of their bytes, so images that look the same share their files and
a second run adds none. A manifest says which file serves which image and style.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.operators import lookalikes, mask, resize, validate
from glyphmill.plans import builds
from glyphmill.session import fresh_path
from glyphmill.sources import rgba, tables
from glyphmill.sources.assets import write_assets

MANIFEST_COLUMNS = ["source", "image_id", "variant", "format", "file_name", "digest"]
#: Checks of a delivered grid; the first that counts anything is the reason to set an image aside.
GRID_CHECKS = ("conflicts", "missing", "out_of_grid", "bad_alpha")


def feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The usable images of all feeds at the cursor size, and the others with source and reason."""
    good, bad = builds.decodable_images(builds.listing_images(spark, folder))
    feed, grid = tables.rgba_images(spark, folder), tables.alpha_grid(spark, folder)
    status = builds.persist(rgba.feed_status(feed), "rgba-status").where("status != 'ok'")
    delivered = builds.persist(mask.delivered_images(grid, planes=True), "delivered-images")
    spoiled = builds.persist(delivered.where("NOT valid").select("image_id"), "spoiled-images")
    report = validate.grid_report(validate.rows_of(grid, spoiled))
    reason = F.coalesce(*[F.when(F.col(check) > 0, F.lit(check)) for check in GRID_CHECKS], F.lit("sizes"))
    usable = {
        "file": good,
        "rgba": resize.cursor_images(rgba.ok_images(feed)),
        "grid": resize.delivered_cursor_images(delivered.where("valid")),
    }
    aside = {
        "file": bad.select("image_id", "reason"),
        "rgba": status.select("image_id", F.col("status").alias("reason")),
        "grid": report.select("image_id", reason.alias("reason")),
    }
    return _together(usable), _together(aside)


def _together(parts: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [rows.select(F.lit(source).alias("source"), "*") for source, rows in parts.items()])


def shape(transparent: str = "free") -> Column:
    """A name for all that decides an image's files: its transparent pixels and its strong strokes."""
    words = F.concat(F.array_join(transparent, ","), F.lit(";"), F.array_join("strong", ","))
    return F.sha2(words, 256).alias("shape")


def shaped_images(usable: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The images of :func:`feeds` with their ``shape``, and each distinct shape once, as the ``image_id``."""
    images = builds.persist(usable.select("source", "image_id", "width", "height", "free", "strong", shape()), "library-images")
    return images, images.select(F.col("shape").alias("image_id"), "width", "height", "free", "strong").dropDuplicates(["image_id"])


def publish_cursor_library(spark: SparkSession, folder: str, library: str | None = None) -> DataFrame:
    """Store every distinct cursor, icon and preview below ``library``; returns the manifest.

    ``library/files`` holds the files, ``library/manifest`` and ``library/set_aside`` are tables. Each
    distinct shape is filled, painted and encoded once, however many images have it.
    """
    library = library or fresh_path(spark, "cursor-library")
    usable, aside = feeds(spark, folder)
    aside.write.mode("overwrite").parquet(f"{library}/set_aside")
    images, shapes = shaped_images(usable)
    assets = builds.cursor_assets(mask.word_masks(shapes), tables.style_variants(spark, folder))
    assets = builds.persist(assets.withColumn("digest", F.sha2("content", 256)), "library-assets")
    distinct = assets.select("digest", "content").dropDuplicates(["digest"])
    write_assets(distinct.select(F.substring("digest", 1, 2).alias("image_id"), F.col("digest").alias("file_name"), "content"), f"{library}/files")
    served = assets.select(F.col("image_id").alias("shape"), "variant", "format", "file_name", "digest")
    images.join(served, "shape").select(*MANIFEST_COLUMNS).write.mode("overwrite").parquet(f"{library}/manifest")
    return spark.read.parquet(f"{library}/manifest")


def find_lookalike_drawings(spark: SparkSession, folder: str, least: float = 0.8) -> DataFrame:
    """Each image that has another of likeness ``least`` or more in any feed, with the likest one.

    Blank images are left out. Candidates are found for a ``least`` of about 0.8 or more; lower ones miss pairs.
    """
    images, shapes = shaped_images(feeds(spark, folder)[0])
    masks = mask.word_masks(shapes).where("opaque > 0")
    drawn = builds.persist(masks.select(F.col("image_id").alias("shape"), shape("outside").alias("drawing"), "outside", "strong"), "drawn")
    drawings = drawn.select("drawing", "outside", "strong").dropDuplicates(["drawing"])
    compared = lookalikes.comparisons(builds.persist(lookalikes.buckets(drawings), "drawing-buckets"))
    likest = builds.persist(lookalikes.likest_drawings(drawings, compared, least), "likest-drawings")
    return lookalikes.name_lookalikes(images.join(drawn.select("shape", "drawing"), "shape").select("source", "image_id", "drawing"), likest)
