"""Cursor encoders: mask rows, device-independent bitmaps, .cur/.ico and previews.

All byte layouts are built with SQL string and binary functions from the
per-image word arrays (``outside`` and ``strong``), one row per image and style.
Only PNG previews are painted and deflated in Python (an Arrow batch job); everything else
stays inside Spark's own expressions, which work on whole rows of pixels as strings of bits.

Layouts (all multi-byte header fields little-endian):

* bitmap: a 40-byte header (40, 32, 64, planes 1, depth 24, compression 0,
  image size 3200, then four zero fields), the colour plane bottom row first in
  B G R order (transparent written black), then the transparency mask bottom row
  first as big-endian 32-bit words with bit ``31 - x`` set where transparent;
* container: reserved 0, type (2 cursor, 1 icon), count 1, then width 32, height
  32, colour count 0, reserved 0, hotspot x and y (cursor) or planes 1 and depth
  24 (icon), the bitmap size 3240 and its offset 22.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.functions import png
from glyphmill.functions.bits import WORD_BITS
from glyphmill.operators.paint import with_variants

CURSOR_SIZE = 32
HOTSPOT = (12, 2)
FORMATS = ("cur", "ico")

# The 40-byte bitmap header for a 32 x 32, 24-bit cursor image with its mask.
BITMAP_HEADER_HEX = "28000000" "20000000" "40000000" "0100" "1800" "00000000" "800C0000" + "00000000" * 4
BITMAP_BYTES = 40 + 32 * 32 * 3 + 32 * 4
CONTAINER_HEADER_BYTES = 22


def _u16le(value: int) -> str:
    return value.to_bytes(2, "little").hex().upper()


def _u32le(value: int) -> str:
    return value.to_bytes(4, "little").hex().upper()


def container_header_hex(fmt: str, hotspot: tuple[int, int] = HOTSPOT) -> str:
    """The 22-byte header of a one-image .cur or .ico file holding a 32 x 32 bitmap."""
    if fmt == "cur":
        kind, a, b = 2, hotspot[0], hotspot[1]
    elif fmt == "ico":
        kind, a, b = 1, 1, 24
    else:
        raise ValueError(f"unknown container format {fmt!r}")
    return (
        _u16le(0)
        + _u16le(kind)
        + _u16le(1)
        + "20200000"
        + _u16le(a)
        + _u16le(b)
        + _u32le(BITMAP_BYTES)
        + _u32le(CONTAINER_HEADER_BYTES)
    )


def cursor_masks(masks: DataFrame) -> DataFrame:
    """The images of ``masks`` that have the cursor size."""
    return masks.filter((F.col("width") == CURSOR_SIZE) & (F.col("height") == CURSOR_SIZE))


def _bits32(word: str) -> str:
    """The low 32 bits of ``word`` as a string of 0 and 1, pixel 0 first."""
    return f"reverse(lpad(bin({word} & {(1 << 32) - 1}L), 32, '0'))"


def _reversed32(word: str) -> str:
    """The low 32 bits of ``word`` mirrored, so that pixel x lands on bit 31 - x."""
    return f"CAST(conv({_bits32(word)}, 2, 10) AS BIGINT)"


def pack_mask_rows(masks: DataFrame, variants: DataFrame) -> DataFrame:
    """One row per cursor image, style and row y with its transparency mask word."""
    rows = cursor_masks(masks).select("image_id", F.posexplode("outside").alias("y", "w"))
    rows = rows.select("image_id", "y", F.expr(_reversed32("w")).alias("bits"))
    return with_variants(rows, variants).select("image_id", "variant", F.col("y").cast("int"), "bits")


def _white_word(i: str) -> str:
    """Word ``i`` of the pixels painted white: kept and not an outlined strong stroke."""
    return f"(~get(outside, {i}) & if(silhouette, -1L, ~get(strong, {i})) & {(1 << WORD_BITS) - 1}L)"


def _mask_hex() -> str:
    return f"concat_ws('', transform(sequence(31, 0, -1), y -> lpad(hex({_reversed32('get(outside, y)')}), 8, '0')))"


def encode_bitmaps(masks: DataFrame, variants: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """One 3240-byte bitmap (colour plane and mask) per cursor image and style, with the columns ``more`` of ``masks``."""
    styled = with_variants(cursor_masks(masks).select("image_id", "width", "height", "outside", "strong", *more), variants)
    white = f"concat_ws('', transform(sequence(31, 0, -1), y -> {_bits32(_white_word('y'))}))"
    colours = f"replace(replace({white}, '1', 'FFFFFF'), '0', '000000')"
    dib = F.unhex(F.concat(F.lit(BITMAP_HEADER_HEX), F.expr(colours), F.expr(_mask_hex())))
    return styled.select("image_id", "variant", "width", "height", dib.alias("dib"), *more)


def encode_containers(
    bitmaps: DataFrame, formats=FORMATS, hotspot: tuple[int, int] = HOTSPOT, more: Sequence[str] = ()
) -> DataFrame:
    """A .cur and an .ico file (or the chosen formats) per bitmap row, with the columns ``more`` of ``bitmaps``."""
    headers = F.array(
        *[F.struct(F.lit(f).alias("format"), F.lit(container_header_hex(f, hotspot)).alias("header")) for f in formats]
    )
    rows = bitmaps.select("image_id", "variant", "dib", F.explode(headers).alias("h"), *more)
    return rows.select(
        "image_id",
        "variant",
        F.col("h.format").alias("format"),
        F.concat_ws(".", "variant", F.col("h.format")).alias("file_name"),
        F.concat(F.unhex(F.col("h.header")), F.col("dib")).alias("content"),
        *more,
    )


PREVIEW_SCHEMA = "image_id string, variant string, file_name string, content binary"
# R G B A of transparent, white and black pixels.
PREVIEW_COLOURS = np.array([[0, 0, 0, 0], [255, 255, 255, 255], [0, 0, 0, 255]], np.uint8)


def _pixels(words: pa.ListScalar, width: int, height: int) -> np.ndarray:
    """The bits of a word array as height x width."""
    return (words.values.to_numpy()[:, None] >> np.arange(WORD_BITS) & 1).reshape(height, -1)[:, :width]


def _png_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        content = []
        for width, height, silhouette, outside, strong in zip(*(rows.column(c) for c in ("width", "height", "silhouette", "outside", "strong"))):
            size = width.as_py(), height.as_py()
            kinds = 1 - _pixels(outside, *size)
            if not silhouette.as_py():
                kinds *= 1 + _pixels(strong, *size)
            content.append(png.encode_rgba(*size, PREVIEW_COLOURS[kinds].tobytes()))
        columns = [rows.column(c) for c in ("image_id", "variant", "file_name")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(content, pa.binary())], ["image_id", "variant", "file_name", "content"])


def render_previews(masks: DataFrame, variants: DataFrame) -> DataFrame:
    """An RGBA PNG per image and style: transparent, white or black pixels."""
    styled = with_variants(masks.select("image_id", "width", "height", "outside", "strong"), variants)
    return styled.withColumn("file_name", F.concat("variant", F.lit("-preview.png"))).mapInArrow(_png_batches, PREVIEW_SCHEMA)
