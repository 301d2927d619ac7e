"""Lanczos resampling of decoded images to the cursor size, one image at a time.

Each pass is a weighted sum: output ``i`` = sum over source ``j`` of
``w(j) * value(j)``, with ``w = L(t)`` normalised to sum 1 over the in-range
``j``, ``L(t) = sinc(t) * sinc(t / 3)`` for ``|t| < 3`` (Lanczos-3) and
``t = (j + 0.5 - (i + 0.5) * s) / max(1, s)``, ``s = source length / size``.
The horizontal pass runs first, then the vertical one; each rounds half away
from zero and clamps to 0..255. The aspect ratio is not kept.

Both passes are matrix products inside an Arrow batch. An image stays one row, so
nothing is shuffled; the row also gets the bit words that the fill works on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.bits import WORD_BITS
from glyphmill.operators.mask import OUTLINE_ALPHA

SIZE = 32
LOBES = 3


@lru_cache(maxsize=256)
def lanczos_weights(length: int) -> np.ndarray:
    """One row of normalised weights over ``length`` source pixels per output pixel."""
    s = length / SIZE
    t = (np.arange(length) + 0.5 - (np.arange(SIZE)[:, None] + 0.5) * s) / max(1.0, s)
    weights = np.where(np.abs(t) < LOBES, np.sinc(t) * np.sinc(t / LOBES), 0.0)
    return weights / weights.sum(1, keepdims=True)


def resized(alpha: np.ndarray) -> np.ndarray:
    """``alpha`` (height x width) at the cursor size; unchanged if it has that size."""
    height, width = alpha.shape
    if (height, width) == (SIZE, SIZE):
        return alpha
    across = np.clip(np.floor(alpha @ lanczos_weights(width).T + 0.5), 0, 255)
    return np.clip(np.floor(lanczos_weights(height) @ across + 0.5), 0, 255).astype(np.uint8)


def alpha_of(width: int, height: int, rgba) -> np.ndarray:
    """The alpha channel of RGBA bytes as height x width."""
    return np.frombuffer(rgba, np.uint8)[3::4].reshape(height, width)


def cursor_columns(found: list[np.ndarray | None]) -> list[pa.Array]:
    """The columns ``alpha``, ``free`` and ``strong`` of images at the cursor size."""
    place, words = np.left_shift(np.int64(1), np.arange(SIZE, dtype=np.int64)), pa.list_(pa.int64())
    return [
        pa.array([None if a is None else a.tobytes() for a in found], pa.binary()),
        pa.array([None if a is None else (a == 0) @ place for a in found], words),
        pa.array([None if a is None else (a >= OUTLINE_ALPHA) @ place for a in found], words),
    ]


def cursor_images(decoded: DataFrame) -> DataFrame:
    """One row per decoded image: its alpha bytes at the cursor size, and their bit words.

    Columns: image_id, width, height, alpha (binary, top row first), free and strong (one
    word per row; see :mod:`glyphmill.operators.mask`).
    """

    def alpha(rows: pa.RecordBatch) -> Iterator[np.ndarray]:
        for width, height, data in zip(*(rows.column(c) for c in ("width", "height", "rgba"))):
            yield alpha_of(width.as_py(), height.as_py(), data.as_buffer())

    return _at_cursor_size(decoded.select("image_id", "width", "height", "rgba"), alpha)


def delivered_cursor_images(checked: DataFrame) -> DataFrame:
    """As :func:`cursor_images`, for the valid images of a delivered grid with their alpha planes."""
    planes = [f"plane{k}" for k in range(8)]

    def alpha(rows: pa.RecordBatch) -> Iterator[np.ndarray]:
        for width, height, *words in zip(*(rows.column(c) for c in ("width", "height", *planes))):
            bits = np.array([w.values.to_numpy() for w in words])[:, :, None] >> np.arange(WORD_BITS) & 1
            pixels = bits.reshape(8, height.as_py(), -1)[:, :, : width.as_py()]
            yield np.tensordot(1 << np.arange(8), pixels, 1).astype(np.uint8)

    return _at_cursor_size(checked.select("image_id", "width", "height", *planes), alpha)


def _at_cursor_size(images: DataFrame, alpha: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            columns = [rows.column("image_id"), *cursor_columns([resized(pixels) for pixels in alpha(rows)])]
            yield pa.RecordBatch.from_arrays(columns, ["image_id", "alpha", "free", "strong"])

    images = images.mapInArrow(run, "image_id string, alpha binary, free array<bigint>, strong array<bigint>")
    return images.select("image_id", F.lit(SIZE).alias("width"), F.lit(SIZE).alias("height"), "alpha", "free", "strong")


def alpha_to_rgba(images: DataFrame) -> DataFrame:
    """``image_id, width, height, rgba`` from alpha bytes; R, G and B are written 0."""
    rgba = F.unhex(F.regexp_replace(F.hex("alpha"), "(..)", "000000$1"))
    return images.select("image_id", "width", "height", rgba.alias("rgba"))
