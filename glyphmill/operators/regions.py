"""Connected transparent regions of each drawing.

The components of alpha-0 pixels under 4-neighbour steps: the background pieces
(touching the border) and every separate hole. A region is named by its first
pixel in row-major order and carries its size and whether it touches the border.

Labelling needs a union-find, which SQL cannot express, so it runs as an Arrow
batch job over the one-row-per-image word table: each image arrives as its packed
``free`` words (a few kilobytes), the regions leave as rows. The work per image is
linear in its number of horizontal runs, and images are independent, so Spark
spreads them over tasks like any other narrow map.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from glyphmill.functions.bits import WORD_BITS

REGION_SCHEMA = "image_id string, region_y int, region_x int, pixels bigint, border boolean"


def row_runs(words, width: int, height: int) -> list[list[tuple[int, int]]]:
    """Per row, the [start, end) runs of set bits of a packed grid."""
    wpr = (width + WORD_BITS - 1) // WORD_BITS
    runs = []
    for y in range(height):
        row = 0
        for k in range(wpr):
            row |= int(words[y * wpr + k]) << (k * WORD_BITS)
        spans = []
        x = 0
        while row:
            gap = (row & -row).bit_length() - 1
            row >>= gap
            x += gap
            length = (~row & (row + 1)).bit_length() - 1
            spans.append((x, x + length))
            row >>= length
            x += length
        runs.append(spans)
    return runs


def label_regions(words, width: int, height: int) -> list[tuple[int, int, int, bool]]:
    """(region_y, region_x, pixels, border) for each 4-connected region."""
    runs = row_runs(words, width, height)
    parent: list[int] = []
    nodes: list[tuple[int, int, int]] = []

    def find(a: int) -> int:
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    previous: list[tuple[int, int, int]] = []
    for y, spans in enumerate(runs):
        current = []
        j = 0
        for start, end in spans:
            node = len(nodes)
            nodes.append((y, start, end))
            parent.append(node)
            while j < len(previous) and previous[j][1] <= start:
                j += 1
            k = j
            while k < len(previous) and previous[k][0] < end:
                ra, rb = find(previous[k][2]), find(node)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
                k += 1
            current.append((start, end, node))
        previous = current
    regions: dict[int, list] = {}
    for node, (y, start, end) in enumerate(nodes):
        root = find(node)
        touches = y == 0 or y == height - 1 or start == 0 or end == width
        region = regions.get(root)
        if region is None:
            regions[root] = [y, start, end - start, touches]
        else:
            region[2] += end - start
            region[3] = region[3] or touches
    return [tuple(r) for r in regions.values()]


def _label_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for image_id, width, height, free in zip(batch["image_id"], batch["width"], batch["height"], batch["free"]):
            for y, x, size, border in label_regions(free, int(width), int(height)):
                out.append((image_id, y, x, size, border))
        yield pd.DataFrame(out, columns=["image_id", "region_y", "region_x", "pixels", "border"]).astype(
            {"region_y": "int32", "region_x": "int32", "pixels": "int64", "border": "bool"}
        )


def transparent_regions(masks: DataFrame) -> DataFrame:
    """One row per connected alpha-0 region of every image in ``masks``."""
    return masks.select("image_id", "width", "height", "free").mapInPandas(_label_batches, REGION_SCHEMA)
