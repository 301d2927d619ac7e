"""Closing gaps in outlines that leak.

The border fill gets into a drawing through any gap of one pixel. A wider brush does not: a square of
``b`` x ``b`` pixels that is moved about the background, one pixel at a time, gets through no gap
narrower than ``b``. What it can't reach and is large enough to hold the brush is the inside of
the drawing. The smallest brush that finds an inside closes the gap; it is ``b - 1`` wide.

An image is one row of 32 words, one per pixel row. A task works on many images at once, with shifts of
whole rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.operators.encode import CURSOR_SIZE as SIZE

ROW = np.uint64((1 << SIZE) - 1)
ONE = np.uint64(1)
#: Images that are worked on at once; a wide brush takes some 30 kB for each.
IMAGES = 500


def grown(state: np.ndarray, free: np.ndarray) -> np.ndarray:
    """``state`` (images x rows) spread through ``free`` by steps up, down, left and right."""
    while True:
        wider = state | state << ONE | state >> ONE
        wider[:, 1:] |= state[:, :-1]
        wider[:, :-1] |= state[:, 1:]
        wider &= free
        if np.array_equal(wider, state):
            return state
        state = wider


def spread(rows: np.ndarray, b: int, first: int) -> np.ndarray:
    """Each set pixel as a square of ``b`` x ``b`` that starts ``first`` places further right and down."""
    steps = range(first, first + b)
    wide = np.bitwise_or.reduce([rows << np.uint64(k) for k in steps])
    out = np.zeros((len(rows), rows.shape[1] + b + 1), np.uint64)
    for k in steps:
        out[:, k : k + rows.shape[1]] |= wide
    return out


def enclosed_by(free: np.ndarray, b: int) -> np.ndarray:
    """The pixels of ``free`` (images x 32 rows) that a brush of ``b`` x ``b`` finds enclosed.

    The brush with its upper left corner on pixel (x, y) is bit ``x + b`` of row ``y + b``. Corners go from ``-b`` to 32,
    so there is a ring of places wholly off the grid, which are all linked. ``b`` is 31 at most, which takes 64 bits.
    """
    places = ~spread(~free & ROW, b, 1) & np.uint64((1 << (SIZE + b + 1)) - 1)
    ring = np.full(places.shape[1], 1 | 1 << (SIZE + b), np.uint64)
    ring[[0, -1]] = (1 << (SIZE + b + 1)) - 1
    at = grown(places & ring, places)
    across = np.bitwise_or.reduce([at >> np.uint64(k) for k in range(1, b + 1)])
    left = free & ~np.bitwise_or.reduce([across[:, k : k + SIZE] for k in range(1, b + 1)])
    narrow, corners = np.bitwise_and.reduce([left >> np.uint64(k) for k in range(b)]), SIZE - b + 1
    squares = np.bitwise_and.reduce([narrow[:, k : k + corners] for k in range(b)])
    return grown(spread(squares, b, 0)[:, :SIZE], left)


def closed_gaps(free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per image the width of the gap that has to be closed, or 0 if none helps, and the pixels then enclosed."""
    if len(free) > IMAGES:
        parts = [closed_gaps(free[first : first + IMAGES]) for first in range(0, len(free), IMAGES)]
        gaps, pixels = zip(*parts)
        return np.concatenate(gaps), np.concatenate(pixels)
    gap, enclosed = np.zeros(len(free), np.int32), np.zeros_like(free)
    for b in range(2, SIZE):
        still = np.flatnonzero(gap == 0)
        if not len(still):
            break
        found = enclosed_by(free[still], b)
        closed = found.any(1)
        gap[still[closed]], enclosed[still[closed]] = b - 1, found[closed]
    return gap, enclosed


def close_gaps(leaky: DataFrame) -> DataFrame:
    """The masks of ``leaky`` cursor-sized images with their gap closed, and columns ``gap`` and ``filled``.

    ``filled`` counts the pixels that are no longer outside. An image that no brush closes has gap 0 and stays as it is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            free = rows.column("free").flatten().to_numpy().reshape(-1, SIZE).astype(np.uint64)
            gap, enclosed = closed_gaps(free)
            outside = pa.array(list((free & ~enclosed).astype(np.int64)), pa.list_(pa.int64()))
            filled = np.bitwise_count(enclosed).sum(1, dtype=np.int64)
            columns = [rows.column("image_id"), rows.column("strong"), outside, pa.array(gap), pa.array(filled)]
            yield pa.RecordBatch.from_arrays(columns, ["image_id", "strong", "outside", "gap", "filled"])

    images = leaky.select("image_id", "free", "strong")
    closed = images.mapInArrow(run, "image_id string, strong array<bigint>, outside array<bigint>, gap int, filled bigint")
    return closed.select("*", F.lit(SIZE).alias("width"), F.lit(SIZE).alias("height"))
