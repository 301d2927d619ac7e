"""The outside mask: transparent background reachable from the grid border.

A pixel is *outside* when its alpha is 0 and a chain of 4-neighbour steps through
alpha-0 pixels links it to an alpha-0 pixel on the border. Transparent pixels that
are not outside are *enclosed*: the holes of the drawing that the fill paints.

Plan. Per image, each row's pixels are packed into 63-bit words with partial
``bit_or`` aggregations: one array for alpha-0 pixels (``free``) and one for strong
strokes (``strong``, alpha >= 96). An image then is a single row of a few kilobytes
(``height * ceil(width / 63)`` longs per array, even for 256 x 256 grids). The
border seeds grow inside ``free`` by shift-and-or steps over all images of a batch
at once: no recursion limit, no join per step, so long winding paths only cost
iterations over a small array.

Everything per image (counts, mask words, bitmaps, previews) is derived from that
one-row-per-image table, and the per-pixel outputs are unpacked from it.

A delivered grid is checked and packed in the same pass (:func:`delivered_masks`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glyphmill.functions import bits

# From this alpha on, a stroke counts as strong: black unless the style is a silhouette.
OUTLINE_ALPHA = 96

# Words that are filled at once, which bounds a task's arrays.
FILLED_WORDS = 1 << 18

# The word arrays that hold the bits of each pixel's alpha.
PLANES = [f"plane{k}" for k in range(8)]

MASKED_COLUMNS = ["image_id", "icon_set", "width", "height", "x", "y", "alpha", "outside"]


def _word_array(name: str) -> str:
    return f"transform(array_sort(collect_list(struct(i, {name}))), c -> c.{name})"


def packed_images(pixels: DataFrame) -> DataFrame:
    """One row per image with its word arrays and pixel-class counts (no fill yet).

    ``pixels`` must hold every position of each image it is kept for; exact copies
    of a row change nothing, since every word is a ``bit_or`` and every count is
    taken from the words. So the raw delivered grid can be packed directly: the
    word aggregation is partial, combining copies and the up-to-63 pixels of a word
    map-side before its exchange, and a hot image spreads over all map tasks. Rows outside
    their grid are left out; they make their image invalid elsewhere.
    """
    inside = "x >= 0 AND x < width AND y >= 0 AND y < height"
    cells = pixels.where(inside).groupBy(
        "image_id",
        "width",
        "height",
        F.expr(bits.word_index()).alias("i"),
    ).agg(
        F.expr(f"bit_or(if(alpha = 0, {bits.bit_of()}, 0L))").alias("free"),
        F.expr(f"bit_or(if(alpha >= {OUTLINE_ALPHA}, {bits.bit_of()}, 0L))").alias("strong"),
        F.expr(f"bit_or(if(alpha > 0 AND alpha < {OUTLINE_ALPHA}, {bits.bit_of()}, 0L))").alias("faint"),
    )
    words = cells.groupBy("image_id", "width", "height").agg(
        F.expr(_word_array("free")).alias("free"),
        F.expr(_word_array("strong")).alias("strong"),
        F.expr("sum(bit_count(free))").alias("zero"),
        F.expr("sum(bit_count(faint))").alias("faint"),
        F.expr("sum(bit_count(strong))").alias("outline"),
    )
    # The smallest icon set of each image, from hash-deduplicated (image, set)
    # pairs: a string minimum over every pixel row would sort them all. The count
    # in the result keeps the optimizer from dropping the dedupe below a min,
    # which on its own ignores duplicates.
    smallest = F.when(F.count(F.lit(1)) > 0, F.min("icon_set"))
    sets = pixels.select("image_id", "icon_set").distinct().groupBy("image_id").agg(smallest.alias("icon_set"))
    return words.join(sets, "image_id").withColumn(
        "pixels", F.col("width").cast("long") * F.col("height").cast("long")
    )


def reached(free: np.ndarray, width: int) -> np.ndarray:
    """The pixels of ``free`` (images x rows x words) that 4-neighbour steps through it link to the border."""
    one, top = np.uint64(1), np.uint64(bits.WORD_BITS - 1)
    border = np.zeros_like(free[:1])
    border[:, [0, -1]] = bits.ALL_BITS
    border[:, :, 0] |= one
    border[:, :, -1] |= one << np.uint64((width - 1) % bits.WORD_BITS)
    out = free & border
    growing, room, state = np.arange(len(free)), free, out
    while len(growing):
        wider = state | state << one | state >> one
        wider[:, :, 1:] |= state[:, :, :-1] >> top
        wider[:, :, :-1] |= (state[:, :, 1:] & one) << top
        wider[:, 1:] |= state[:, :-1]
        wider[:, :-1] |= state[:, 1:]
        wider &= room
        changed = (wider != state).any((1, 2))
        state = wider
        if 2 * np.count_nonzero(changed) <= len(growing):  # go on with the images that still grow
            out[growing] = state
            growing, room, state = growing[changed], room[changed], state[changed]
    return out


def fill_outside(packed: DataFrame) -> DataFrame:
    """Add ``outside``, the word array of pixels reachable from the border.

    The images of a batch that have one size are filled together. As a step of its own the fill runs once per
    image; an expression would be copied into whatever reads ``outside``, such as a search over all pixels.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            free = rows.column("free")
            ends = free.offsets.to_numpy() - free.offsets[0].as_py()
            words = free.flatten().to_numpy().astype(np.uint64)
            outside = np.zeros_like(words)
            sizes = np.stack([rows.column("width").to_numpy(), rows.column("height").to_numpy()], 1)
            for width, height in np.unique(sizes, axis=0).tolist():
                per_row = -(-width // bits.WORD_BITS)
                alike = ends[:-1][(sizes == (width, height)).all(1)]
                step = max(1, FILLED_WORDS // max(1, height * per_row))
                for first in range(0, len(alike) if width and height else 0, step):
                    at = alike[first : first + step, None] + np.arange(height * per_row)
                    outside[at] = reached(words[at].reshape(-1, height, per_row), width).reshape(at.shape)
            filled = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(outside.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([*rows.columns, filled], [*rows.schema.names, "outside"])

    return packed.mapInArrow(run, T.StructType([*packed.schema.fields, T.StructField("outside", T.ArrayType(T.LongType()))]))


def checked_images(grid: DataFrame, planes: bool = False) -> DataFrame:
    """As :func:`packed_images`, for the valid images of a delivered grid, from one scan."""
    return delivered_images(grid, planes).where("valid").drop("valid", "plain")


def delivered_images(grid: DataFrame, planes: bool = False) -> DataFrame:
    """All images of a delivered grid, packed; whether each is ``valid``, and whether it is also ``plain``.

    With ``planes``, the word arrays ``plane0`` to ``plane7`` hold the bits of each pixel's alpha.
    A plain image came with each pixel once and all under one icon set, so its words tell every row.

    Exact copies are allowed; an image is valid if each position is otherwise held by one
    row with alpha in 0..255, no row lies outside the grid and all rows give one size.
    For each of the eight bits of alpha, one word marks the pixels where it is 1 and one
    those where it is 0. A pixel in both was delivered with different values. A pixel
    delivered under two icon sets shows when the words of both sets are merged.
    """
    usable = "coalesce(x >= 0 AND x < width AND y >= 0 AND y < height AND alpha BETWEEN 0 AND 255, false)"
    pixels = grid.select(
        "image_id",
        "icon_set",
        "width",
        "height",
        F.expr(f"if({usable}, {bits.word_index()}, -1L)").alias("i"),
        F.expr(f"if({usable}, {bits.bit_of()}, 0L)").alias("bit"),
        F.expr(f"if({usable}, CAST(alpha AS INT), 0)").alias("alpha"),
    )
    marks = [
        F.expr(f"bit_or(if((alpha & {1 << k}) {test} 0, bit, 0L))").alias(f"{name}{k}")
        for k in range(8)
        for name, test in (("one", "!="), ("zero", "="))
    ]
    delivered = pixels.groupBy("image_id", "icon_set", "width", "height", "i").agg(
        *marks, F.expr(f"bit_or(if(alpha >= {OUTLINE_ALPHA}, bit, 0L))").alias("strong"), F.count(F.lit(1)).alias("rows")
    )
    ones = [f"one{k}" for k in range(8)] if planes else []
    clash = " | ".join(f"(one{k} & zero{k})" for k in range(8))
    words = delivered.select(
        "image_id",
        "icon_set",
        "width",
        "height",
        "i",
        F.expr("one0 | zero0").alias("held"),
        F.expr(" & ".join(f"zero{k}" for k in range(8))).alias("free"),
        "strong",
        "rows",
        *ones,
        F.expr(f"i >= 0 AND ({clash}) = 0").alias("good"),
    )
    merged = words.groupBy("image_id", "width", "height", "i").agg(
        F.min("icon_set").alias("icon_set"),
        F.expr("bit_or(free)").alias("free"),
        F.expr("bit_or(strong)").alias("strong"),
        *[F.expr(f"bit_or({one})").alias(one) for one in ones],
        F.expr("bit_count(bit_or(held))").alias("held"),
        F.expr("every(good) AND sum(bit_count(held)) = bit_count(bit_or(held))").alias("good"),
        F.expr("count(1) = 1 AND sum(rows) = bit_count(bit_or(held))").alias("once"),
    )
    images = merged.groupBy("image_id").agg(
        F.min("icon_set").alias("icon_set"),
        F.min("width").alias("width"),
        F.min("height").alias("height"),
        F.expr("every(good) AND min(width) = max(width) AND min(height) = max(height)").alias("good"),
        F.sum("held").alias("held"),
        F.expr("every(once) AND min(icon_set) <=> max(icon_set) AND count(icon_set) IN (0, count(1))").alias("once"),
        F.expr(_word_array("free")).alias("free"),
        F.expr(_word_array("strong")).alias("strong"),
        *[F.expr(_word_array(one)).alias(f"plane{k}") for k, one in enumerate(ones)],
        F.expr("sum(bit_count(free))").alias("zero"),
        F.expr("sum(bit_count(strong))").alias("outline"),
    )
    pixels_of_image = F.col("width").cast("long") * F.col("height").cast("long")
    return (
        images.withColumn("pixels", pixels_of_image)
        .withColumn("valid", F.coalesce(F.col("good") & (F.col("held") == F.col("pixels")), F.lit(False)))
        .withColumn("plain", F.col("valid") & F.col("once"))
        .withColumn("faint", F.col("pixels") - F.col("zero") - F.col("outline"))
        .drop("good", "held", "once")
    )


def delivered_masks(grid: DataFrame) -> DataFrame:
    """:func:`image_masks` of the valid images of a delivered grid."""
    return _masks(checked_images(grid))


def delivered_pixels(grid: DataFrame) -> DataFrame:
    """Each pixel of the valid images of a delivered grid once, with a BOOLEAN ``outside`` column."""
    cells = unpacked_pixels(_masks(checked_images(grid, planes=True), PLANES), ["outside"])
    return cells.withColumn("outside", F.col("outside") == 1)


def unpacked_pixels(images: DataFrame, marks: Sequence[str] = ()) -> DataFrame:
    """Each pixel of images with ``PLANES``, and its bit in each of the word arrays ``marks``.

    The pixels are unpacked from the words of each image, so no pixel rows are shuffled: first one
    row per word, then one per bit of it.
    """
    per_row = bits.words_per_row()
    words = images.select("image_id", "icon_set", "width", "height", F.posexplode(F.arrays_zip(*marks, *PLANES)).alias("i", "word"))
    in_word = f"least({bits.WORD_BITS}, width - (i % {per_row}) * {bits.WORD_BITS})"
    cells = words.select(
        "image_id", "icon_set", "width", "height", "i", "word.*", F.explode(F.expr(f"sequence(0, {in_word} - 1)")).alias("bit")
    )
    alpha = " | ".join(f"shiftleft(shiftright(plane{k}, bit) & 1L, {k})" for k in range(8))
    return cells.select(
        "image_id",
        "icon_set",
        "width",
        "height",
        F.expr(f"CAST((i % {per_row}) * {bits.WORD_BITS} + bit AS INT)").alias("x"),
        F.expr(f"CAST(i DIV {per_row} AS INT)").alias("y"),
        F.expr(f"CAST({alpha} AS SMALLINT)").alias("alpha"),
        *[F.expr(f"shiftright({mark}, bit) & 1L").alias(mark) for mark in marks],
    )


def image_masks(pixels: DataFrame) -> DataFrame:
    """Per image: word arrays ``free``, ``strong``, ``outside`` and the class counts.

    ``pixels`` is a dense grid per image (copies allowed).

    Columns: image_id, icon_set, width, height, free, strong, outside, pixels,
    outside_pixels, enclosed, faint, outline, opaque.
    """
    return _masks(packed_images(pixels))


def word_masks(images: DataFrame) -> DataFrame:
    """:func:`image_masks` of images that already carry their ``free`` and ``strong`` words."""
    count = "aggregate({}, 0L, (a, w) -> a + bit_count(w))"
    packed = images.select(
        "image_id",
        F.lit(None).cast("string").alias("icon_set"),
        "width",
        "height",
        "free",
        "strong",
        F.expr(count.format("free")).alias("zero"),
        F.expr(count.format("strong")).alias("outline"),
        F.expr("CAST(width AS BIGINT) * height").alias("pixels"),
    )
    return _masks(packed.withColumn("faint", F.col("pixels") - F.col("zero") - F.col("outline")))


def _masks(packed: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    filled = fill_outside(packed)
    outside_pixels = F.expr("aggregate(outside, 0L, (a, w) -> a + bit_count(w))")
    return filled.select(
        "image_id",
        "icon_set",
        "width",
        "height",
        "free",
        "strong",
        "outside",
        F.col("pixels").cast("long").alias("pixels"),
        outside_pixels.alias("outside_pixels"),
        (F.col("zero") - outside_pixels).cast("long").alias("enclosed"),
        F.col("faint").cast("long").alias("faint"),
        F.col("outline").cast("long").alias("outline"),
        (F.col("pixels") - outside_pixels).cast("long").alias("opaque"),
        *more,
    )


def outside_mask(pixels: DataFrame, masks: DataFrame | None = None) -> DataFrame:
    """``pixels`` (a usable grid) with a BOOLEAN ``outside`` column."""
    masks = image_masks(pixels) if masks is None else masks
    words = masks.select("image_id", F.col("outside").alias("outside_words"))
    return pixels.join(words, "image_id").select(
        *pixels.columns,
        F.expr(bits.test_bit("outside_words")).alias("outside"),
    )


def enclosed_pixels(masks: DataFrame) -> DataFrame:
    """The holes: alpha-0 pixels that the border fill does not reach, from the words of each image."""
    words = masks.where("enclosed > 0").select(
        "image_id", "width", F.posexplode(F.expr("zip_with(free, outside, (f, o) -> f & ~o)")).alias("i", "word")
    )
    cells = words.where("word != 0").select("*", F.explode(F.expr(f"sequence(0, {bits.WORD_BITS - 1})")).alias("bit"))
    per_row = bits.words_per_row()
    return cells.where("(shiftright(word, bit) & 1L) = 1L").select(
        "image_id",
        F.expr(f"CAST((i % {per_row}) * {bits.WORD_BITS} + bit AS INT)").alias("x"),
        F.expr(f"CAST(i DIV {per_row} AS INT)").alias("y"),
    )
