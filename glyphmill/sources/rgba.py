"""The decoded-image feed: delivery checks and the alpha projection.

A feed row is ``image_id, icon_set, width, height, rgba`` with R G B A bytes, top
row first. Repeated deliveries of one image must be exact copies; anything else
is a conflict. Only images with status ``ok`` go on to be resized and masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_COLUMNS = ["image_id", "icon_set", "width", "height", "rgba"]


def feed_status(feed: DataFrame) -> DataFrame:
    """One row per image_id: ``icon_set``, ``copies`` and ``status``.

    Rows are grouped by all columns first (grouping treats NULLs as equal), so an
    image with more than one distinct row is a conflict. Buffers are compared by
    length and digest, so they are not shuffled.
    """
    outline = feed.select(*FEED_COLUMNS[:-1], F.octet_length("rgba").alias("bytes"), F.sha2("rgba", 256).alias("digest"))
    distinct = outline.groupBy(*outline.columns).agg(F.count(F.lit(1)).alias("n"))
    size = F.col("width").cast("long") * F.col("height").cast("long") * 4
    row_status = (
        F.when(F.col("bytes").isNull(), F.lit("no_data"))
        .when((F.col("width") <= 0) | (F.col("height") <= 0), F.lit("empty"))
        .when(F.col("bytes") != size, F.lit("bad_length"))
        .otherwise(F.lit("ok"))
    )
    per_row = distinct.select("image_id", "icon_set", "n", row_status.alias("row_status"))
    per_image = per_row.groupBy("image_id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("icon_set").alias("icon_set"),
        F.min("row_status").alias("row_status"),
    )
    status = F.when(F.col("versions") > 1, F.lit("conflict")).otherwise(F.col("row_status"))
    return per_image.select("image_id", "icon_set", F.col("copies").cast("long"), status.alias("status"))


def ok_images(feed: DataFrame) -> DataFrame:
    """One row per image whose status is ``ok``: ``image_id, icon_set, width, height, rgba``."""
    status = feed_status(feed).filter(F.col("status") == "ok").select("image_id")
    distinct = feed.select(*FEED_COLUMNS).dropDuplicates(["image_id"])
    return distinct.join(status, "image_id")


def set_aside(feed: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Feed rows of images whose status is not ``ok``, with that status."""
    status = (feed_status(feed) if status is None else status).filter(F.col("status") != "ok").select("image_id", "status")
    return feed.select(*FEED_COLUMNS).join(status, "image_id")


def byte_at(buffer: str, offset: str) -> Column:
    """The unsigned byte at 0-based ``offset`` of a binary column, as SMALLINT."""
    return F.expr(f"CAST(conv(hex(substring({buffer}, {offset} + 1, 1)), 16, 10) AS SMALLINT)")


def alpha_pixels(images: DataFrame) -> DataFrame:
    """One row per pixel with the alpha byte of its RGBA quadruple.

    Bytes are read with binary ``substring``, whose offsets are byte offsets, so
    each pixel costs the same whatever the size of the buffer.
    """
    exploded = images.select(
        "image_id",
        "width",
        "height",
        "rgba",
        F.explode(F.expr("sequence(0, width * height - 1)")).alias("p"),
    )
    return exploded.select(
        "image_id",
        "width",
        "height",
        F.expr("CAST(p % width AS INT)").alias("x"),
        F.expr("CAST(p DIV width AS INT)").alias("y"),
        byte_at("rgba", "4 * p + 3").alias("alpha"),
    )
