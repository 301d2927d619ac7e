"""Sheets that show a cursor in every paint style on several backgrounds.

A sheet is made of tiles of the image's size: one column per background, one row per style.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.functions import png
from glyphmill.functions.bits import WORD_BITS
from glyphmill.operators.paint import FILL, OUTLINE

LIGHT, WHITE, DARK, BLUE = (240, 240, 240), (255, 255, 255), (32, 32, 32), (0, 0, 255)
BACKGROUNDS = (LIGHT, WHITE, DARK, BLUE)


def unpacked(words: np.ndarray, width: int, height: int) -> np.ndarray:
    """The pixels (height x width) of an image's bit words."""
    bits = (words[:, None] >> np.arange(WORD_BITS)) & 1
    return bits.reshape(height, -1)[:, :width].astype(bool)


def sheet(outside: np.ndarray, strong: np.ndarray, silhouettes: list[bool], backgrounds: np.ndarray) -> np.ndarray:
    """The RGBA pixels of a sheet with a row of tiles per style and a column per background."""
    height, width = outside.shape
    tiles = np.full((len(silhouettes), height, len(backgrounds), width, 4), 255, np.uint8)
    for row, silhouette in zip(tiles, silhouettes):
        painted = np.where((strong & (not silhouette))[:, :, None], np.uint8(OUTLINE), np.uint8(FILL))
        shown = np.where(outside[None, :, :, None], backgrounds[:, None, None, :], painted[None])
        row[..., :3] = shown.transpose(1, 0, 2, 3)
    return tiles.reshape(len(silhouettes) * height, len(backgrounds) * width, 4)


def background_sheets(masks: DataFrame, variants: DataFrame, backgrounds=BACKGROUNDS) -> DataFrame:
    """image_id, width, height and content (a PNG) of the sheet of each image.

    Styles come from the top in the order of their names, backgrounds from the left as given.
    Without styles or backgrounds there is nothing to show, and no rows.
    """
    colours = np.array(backgrounds, np.uint8).reshape(-1, 3)
    style = F.struct("variant", F.coalesce("silhouette", F.lit(False)).alias("silhouette"))
    styles = variants.agg(F.array_sort(F.collect_list(style)).alias("styles")).where(F.size("styles") > 0)
    rows = masks.select("image_id", "width", "height", "outside", "strong").crossJoin(styles.select("styles.silhouette"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for image_id, width, height, outside, strong, silhouettes in zip(*rows.columns):
                size = width.as_py(), height.as_py()
                pixels = sheet(*(unpacked(w.values.to_numpy(), *size) for w in (outside, strong)), silhouettes.as_py(), colours)
                high, wide = pixels.shape[:2]
                content = png.encode_rgba(wide, high, pixels.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([image_id.as_py()]), pa.array([wide], pa.int32()), pa.array([high], pa.int32()), pa.array([content], pa.binary())],
                    ["image_id", "width", "height", "content"],
                )

    if not len(colours):
        rows = rows.limit(0)
    return rows.mapInArrow(run, "image_id string, width int, height int, content binary")
