"""Groups of images that give the very same cursor for a paint style.

Two cursor-sized images are identical for a style when every pixel has the same
class. The classes are fully described by bit words: the outside words, plus the
strong-stroke words in an outlined style (a silhouette has no black). That
signature is compared exactly, as an array, never through a hash alone.

The group aggregate is partial, so a signature shared by a large share of all
images (blank art, say) is combined map-side. The join back to the images is
keyed by that same signature; adaptive execution splits the hot key's partition
across tasks instead of sending it to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.operators.encode import cursor_masks
from glyphmill.operators.paint import with_variants


def cursor_signatures(masks: DataFrame, variants: DataFrame) -> DataFrame:
    """``image_id, variant, signature`` for every cursor-sized image and style."""
    styled = with_variants(cursor_masks(masks).select("image_id", "outside", "strong"), variants)
    signature = F.when(F.col("silhouette"), F.col("outside")).otherwise(F.concat("outside", "strong"))
    return styled.select("image_id", "variant", signature.alias("signature"))


def identical_cursor_groups(masks: DataFrame, variants: DataFrame) -> DataFrame:
    """One row per image and style whose cursor is shared by two or more images."""
    signed = cursor_signatures(masks, variants)
    groups = (
        signed.groupBy("variant", "signature")
        .agg(F.min("image_id").alias("group_id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )
    return signed.join(groups, ["variant", "signature"]).select(
        "image_id", "variant", "group_id", F.col("copies").cast("long")
    )
