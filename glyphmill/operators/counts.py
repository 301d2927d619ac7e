"""Counts and reports over the per-image mask table.

Everything here starts from :func:`glyphmill.operators.mask.image_masks`, one row
per valid image, so no job goes back to pixel rows. Per-style counts follow from
the per-image class counts: transparent is the outside count in every style,
black is the strong-stroke count in an outlined style and 0 in a silhouette.
Aggregations by icon set use partial (map-side) aggregation, so a set holding a
large share of all images adds rows to many tasks, not to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.functions import bits
from glyphmill.operators.paint import with_variants

HOTSPOT = (12, 2)


def report_line(variant: str = "variant", opaque: str = "opaque", hotspot: tuple[int, int] = HOTSPOT):
    """The tool's report line: '{variant}: {opaque} opaque pixels, hotspot (12, 2)'."""
    return F.format_string(f"%s: %d opaque pixels, hotspot ({hotspot[0]}, {hotspot[1]})", F.col(variant), F.col(opaque))


def pixel_class_totals(masks: DataFrame) -> DataFrame:
    return masks.select(
        "image_id",
        "width",
        "height",
        "pixels",
        F.col("outside_pixels").alias("outside"),
        "enclosed",
        "faint",
        "outline",
        "opaque",
    )


def opaque_counts(masks: DataFrame, variants: DataFrame, hotspot: tuple[int, int] = HOTSPOT) -> DataFrame:
    """Opaque pixels per image and style, with the report line; blank images give 0."""
    styled = with_variants(masks.select("image_id", "opaque"), variants)
    return styled.select(
        "image_id", "variant", "opaque", report_line(hotspot=hotspot).alias("summary")
    )


def variant_colour_counts(masks: DataFrame, variants: DataFrame) -> DataFrame:
    styled = with_variants(masks.select("image_id", "outside_pixels", "outline", "opaque"), variants)
    black = F.when(F.col("silhouette"), F.lit(0)).otherwise(F.col("outline")).cast("long")
    return styled.select(
        "image_id",
        "variant",
        F.col("outside_pixels").alias("transparent"),
        (F.col("opaque") - black).alias("white"),
        black.alias("black"),
    )


def leaky_masks(masks: DataFrame) -> DataFrame:
    """Drawings with strong strokes and background but no hole: the fill leaked."""
    return masks.filter((F.col("outline") > 0) & (F.col("outside_pixels") > 0) & (F.col("enclosed") == 0))


def leaky_outlines(masks: DataFrame) -> DataFrame:
    return leaky_masks(masks).select("image_id", "icon_set", "outline", F.col("outside_pixels").alias("outside"))


def degenerate_cursors(masks: DataFrame) -> DataFrame:
    """Images whose cursor would be empty ('blank') or a solid rectangle ('solid')."""
    kind = F.when(F.col("opaque") == 0, F.lit("blank")).when(F.col("outside_pixels") == 0, F.lit("solid"))
    return masks.select("image_id", kind.alias("kind")).filter(F.col("kind").isNotNull())


def alpha_histogram(pixels: DataFrame) -> DataFrame:
    """Pixels per exact icon set and alpha value, over valid images."""
    return pixels.groupBy("icon_set", "alpha").agg(F.count(F.lit(1)).alias("pixels"))


def image_sets(grid: DataFrame) -> DataFrame:
    """Distinct (icon_set, image_id) pairs as delivered."""
    return grid.select("icon_set", "image_id").distinct()


def set_fill_summary(grid: DataFrame, masks: DataFrame) -> DataFrame:
    """Per exact icon set: images, invalid images (those without a mask) and pixel-class sums."""
    totals = ["pixels", "outside", "enclosed", "faint", "outline", "opaque"]
    classes = pixel_class_totals(masks).select("image_id", *totals)
    return image_sets(grid).join(classes, "image_id", "left").groupBy("icon_set").agg(
        F.count(F.lit(1)).alias("images"),
        F.count_if(F.col("pixels").isNull()).alias("invalid_images"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in totals],
    )


def opaque_count_quantiles(masks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of opaque pixels per exact icon set.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a dominant set is summarised without gathering its values.
    """
    return masks.groupBy("icon_set").agg(
        F.count(F.lit(1)).alias("images"),
        F.percentile_approx("opaque", 0.5, accuracy).alias("p50"),
        F.percentile_approx("opaque", 0.9, accuracy).alias("p90"),
    ).select("icon_set", "images", F.col("p50").cast("long"), F.col("p90").cast("long"))


def distinct_shape_estimate(masks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct shapes (width, height, outside positions) per exact icon set.

    A shape is hashed to 64 bits and counted with HyperLogLog++ sketches, which
    merge across tasks in constant memory per set.
    """
    shape = F.xxhash64("width", "height", "outside")
    return masks.groupBy("icon_set").agg(F.approx_count_distinct(shape, rsd).cast("long").alias("shapes"))


def hotspot_transparent_cursors(
    masks: DataFrame, variants: DataFrame, hotspot: tuple[int, int] = HOTSPOT, size: int = 32
) -> DataFrame:
    """Cursors whose click point is see-through, with the nearest opaque pixel.

    Transparency does not depend on the paint style, so an image qualifies in
    every style at once; the style only decides the colour of the nearest opaque
    pixel (``nearest_kind``). Nearest means the smallest squared distance to the
    hotspot, ties going to the smaller y and then the smaller x. A blank image has
    no opaque pixel and gives NULL there.

    The search runs on the image's own bit words: one ``array_min`` over at most
    width x height candidates per flagged image, with no pixel rows and no shuffle.
    """
    hx, hy = hotspot
    cursors = masks.filter((F.col("width") == size) & (F.col("height") == size))
    flagged = cursors.filter(F.expr(bits.test_bit("outside", str(hx), str(hy))))
    candidates = (
        "transform(sequence(0, width * height - 1), p -> named_struct("
        f"'d', (p % width - {hx}) * (p % width - {hx}) + (p DIV width - {hy}) * (p DIV width - {hy}), "
        "'y', p DIV width, 'x', p % width))"
    )
    kept = f"filter({candidates}, c -> NOT ({bits.test_bit('outside', 'c.x', 'c.y')}))"
    found = flagged.select("image_id", "icon_set", "width", "strong", F.expr(f"array_min({kept})").alias("near"))
    styled = with_variants(found, variants)
    strong = F.expr(bits.test_bit("strong", "near.x", "near.y"))
    kind = F.when(F.col("near").isNull(), F.lit(None).cast("string")).when(
        F.col("silhouette") | ~strong, F.lit("white")
    ).otherwise(F.lit("black"))
    return styled.select(
        "image_id",
        "icon_set",
        "variant",
        F.col("near.x").cast("int").alias("nearest_x"),
        F.col("near.y").cast("int").alias("nearest_y"),
        F.sqrt(F.col("near.d")).alias("distance"),
        kind.alias("nearest_kind"),
    )
