"""Paint styles: fan pixels out to each style and class them.

Each pixel ends up transparent (the outside background), white (the fill: holes,
faint strokes, and every kept pixel of a silhouette style) or black (strong
strokes of an outlined style).

Every row is paired with every row of the style table, which is what is asked for;
the optimizer sends the smaller side to the larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphmill.operators.mask import OUTLINE_ALPHA

FILL = (255, 255, 255)
OUTLINE = (0, 0, 0)

COLOR_TYPE = "struct<r: smallint, g: smallint, b: smallint>"


def with_variants(df: DataFrame, variants: DataFrame) -> DataFrame:
    """Every row of ``df`` once per paint style, with ``variant`` and ``silhouette``."""
    return df.crossJoin(variants.select("variant", F.coalesce("silhouette", F.lit(False)).alias("silhouette")))


def expand_variants(masked: DataFrame, variants: DataFrame) -> DataFrame:
    styled = with_variants(masked, variants)
    return styled.select("image_id", "variant", "silhouette", "x", "y", "alpha", "outside")


def pixel_kind(outside: Column, silhouette: Column, alpha: Column) -> Column:
    return (
        F.when(outside, F.lit("transparent"))
        .when(silhouette | (alpha < OUTLINE_ALPHA), F.lit("white"))
        .otherwise(F.lit("black"))
    )


def _color(rgb: tuple[int, int, int]) -> Column:
    return F.struct(*[F.lit(v).cast("smallint").alias(n) for v, n in zip(rgb, "rgb")])


def pixel_color(kind: Column, fill: tuple[int, int, int] = FILL, outline: tuple[int, int, int] = OUTLINE) -> Column:
    return (
        F.when(kind == "white", _color(fill))
        .when(kind == "black", _color(outline))
        .otherwise(F.lit(None).cast(COLOR_TYPE))
    )


def classify_pixels(masked: DataFrame, variants: DataFrame, fill=FILL, outline=OUTLINE) -> DataFrame:
    """One row per pixel and style; ``color`` is NULL where the pixel is transparent."""
    styled = with_variants(masked, variants)
    kind = pixel_kind(F.col("outside"), F.col("silhouette"), F.col("alpha"))
    return styled.select(
        "image_id",
        "variant",
        "x",
        "y",
        "alpha",
        "outside",
        pixel_color(kind, fill, outline).alias("color"),
    )


def hotspot_pixels(masked: DataFrame, variants: DataFrame, hotspot: tuple[int, int] = (12, 2), size: int = 32) -> DataFrame:
    """What lies under the click point of each cursor-sized image, per style."""
    hx, hy = hotspot
    spot = masked.filter(
        (F.col("width") == size) & (F.col("height") == size) & (F.col("x") == hx) & (F.col("y") == hy)
    )
    styled = with_variants(spot, variants)
    return styled.select(
        "image_id",
        "variant",
        "alpha",
        pixel_kind(F.col("outside"), F.col("silhouette"), F.col("alpha")).alias("kind"),
    )
