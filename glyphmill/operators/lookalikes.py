"""Finding drawings that are nearly the same.

The likeness of two drawings is the number of pixels with the same colour in both, divided by the number
coloured in at least one.

Candidates come from MinHash. A drawing is the set of its coloured pixels, each with its colour, and two
drawings meet in a bucket if the first elements of both agree under ``ROWS`` random orders. Drawings of likeness
0.8 share two thirds of their elements or more, so at least 98.8 % of such pairs meet in one of their ``BANDS``
buckets; at likeness 0.9, nearly all do. Within a bucket all drawings are compared by matrix products, and only the
likest of each leaves the task. A large bucket is cut into parts and each two parts are compared by themselves,
so no drawing is left out and no comparison holds more than two parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.operators.encode import CURSOR_SIZE as SIZE

PIXELS = SIZE * SIZE
BANDS, ROWS = 48, 6
#: Drawings in one part of a bucket, and drawings compared with a part at a time.
PART, BLOCK = 2000, 500
#: Elements of an order that are looked at first; most drawings have one of them.
FIRST = 64


def coloured_pixels(rows: pa.RecordBatch) -> np.ndarray:
    """Per drawing, which pixels are white and then which are black, from its words ``outside`` and ``strong``."""
    words = (rows.column(c).flatten().to_numpy().astype("<u4").reshape(-1, SIZE) for c in ("outside", "strong"))
    outside, strong = (np.unpackbits(w.view(np.uint8), axis=1, bitorder="little").astype(bool) for w in words)
    return np.concatenate([~outside & ~strong, ~outside & strong], 1)


def first_elements(sets: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The place in ``order`` of the first element that each set holds."""
    head = sets[:, order[:FIRST]]
    found = head.argmax(1)
    late = ~head[np.arange(len(sets)), found]
    found[late] = sets[late][:, order].argmax(1)
    return found


def buckets(drawings: DataFrame) -> DataFrame:
    """``drawing`` once for each of its buckets."""
    chance = np.random.default_rng(0)
    orders = [chance.permutation(2 * PIXELS) for _ in range(BANDS * ROWS)]
    factors = chance.integers(1, 1 << 62, (BANDS * ROWS, 1), np.int64) | 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sets = coloured_pixels(rows)
            places = np.array([first_elements(sets, order) for order in orders]) + 1
            keys = (places * factors).reshape(BANDS, ROWS, -1).sum(1).T
            yield pa.RecordBatch.from_arrays([rows.column("drawing"), pa.array(list(keys), pa.list_(pa.int64()))], ["drawing", "buckets"])

    found = drawings.select("drawing", "outside", "strong").mapInArrow(run, "drawing string, buckets array<bigint>")
    return found.select("drawing", F.explode("buckets").alias("bucket"))


def comparisons(placed: DataFrame, part: int = PART) -> DataFrame:
    """The rows of ``placed`` in buckets shared by several drawings, once for each comparison they take part in.

    A comparison is between the parts ``low`` and ``high`` of a bucket; ``own`` is the drawing's part.
    """
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / part)
    split = placed.join(sizes, "bucket").select("drawing", "bucket", parts.alias("parts"), F.pmod(F.xxhash64("drawing"), parts).alias("own"))
    met = split.select("drawing", "bucket", "own", F.explode(F.expr("sequence(0L, parts - 1)")).alias("other"))
    return met.select("drawing", "bucket", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def likest_of(sets: np.ndarray, others: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each set its likest among ``others`` and their likeness; if these are the ``same`` sets, another than itself."""
    best, likeness = np.zeros(len(sets), np.int64), np.zeros(len(sets))
    theirs = others.astype(np.float32)
    kept = theirs[:, :PIXELS] + theirs[:, PIXELS:]
    for start in range(0, len(sets), BLOCK):
        ours = sets[start : start + BLOCK].astype(np.float32)
        our_kept = ours[:, :PIXELS] + ours[:, PIXELS:]
        either = our_kept.sum(1)[:, None] + kept.sum(1) - our_kept @ kept.T
        alike = (ours @ theirs.T).astype(float) / either
        line = np.arange(len(ours))
        if same:
            alike[line, start + line] = -1
        chosen = alike.argmax(1)
        best[start : start + BLOCK], likeness[start : start + BLOCK] = chosen, alike[line, chosen]
    return best, likeness


def likest_drawings(drawings: DataFrame, compared: DataFrame, least: float) -> DataFrame:
    """``drawing``, its likest other drawing ``like`` and their ``likeness``, where that is ``least`` or more."""
    cell = ["bucket", "low", "high"]

    def compare(rows: pa.RecordBatch, sets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        own, low, high = (rows.column(c).to_numpy() for c in ("own", "low", "high"))
        cuts = np.flatnonzero(np.diff(rows.column("bucket").to_numpy()) | np.diff(low) | np.diff(high)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(own)]):
            lower = start + np.flatnonzero(own[start:end] == low[start])
            upper = start + np.flatnonzero(own[start:end] == high[start])
            same = low[start] == high[start]
            for ours, theirs in [(lower, upper)] if same else [(lower, upper), (upper, lower)]:
                if len(ours) and len(theirs) > same:
                    best, likeness = likest_of(sets[ours], sets[theirs], same)
                    good = likeness >= least
                    yield ours[good], theirs[best[good]], likeness[good]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for rows in batches:
            if not rows.num_rows:
                continue
            # The last comparison of a batch may go on in the next one.
            last = np.logical_and.reduce([rows.column(c).to_numpy() == rows.column(c)[-1].as_py() for c in cell])
            cut = rows.num_rows - int(last.sum())
            if cut:
                yield from results(held + [rows.slice(0, cut)])
                held = []
            elif held and any(held[-1].column(c)[-1] != rows.column(c)[0] for c in cell):
                yield from results(held)
                held = []
            held.append(rows.slice(cut))
        yield from results(held)

    def results(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pa.Table.from_batches(parts).combine_chunks().to_batches() if parts else []:
            found = list(compare(rows, coloured_pixels(rows)))
            if found:
                ours, theirs, likeness = (np.concatenate(c) for c in zip(*found))
                names = rows.column("drawing")
                yield pa.RecordBatch.from_arrays([names.take(pa.array(ours)), names.take(pa.array(theirs)), pa.array(likeness)], ["drawing", "like", "likeness"])

    words = drawings.select("drawing", "outside", "strong")
    ordered = compared.join(words, "drawing").repartition(*cell).sortWithinPartitions(*cell)
    pairs = ordered.mapInArrow(run, "drawing string, like string, likeness double")
    likest = F.max(F.struct("likeness", "like")).alias("likest")
    return pairs.groupBy("drawing").agg(likest).select("drawing", "likest.*")


def name_lookalikes(images: DataFrame, likest: DataFrame) -> DataFrame:
    """Per image (``source``, ``image_id``, ``drawing``) the likest other image, if it has one.

    An image whose drawing others have too gets one of those; any other gets an image of the likest drawing.
    """
    image = F.struct("source", "image_id")
    ends = images.groupBy("drawing").agg(F.min(image).alias("first"), F.max(image).alias("last"))
    others = likest.join(ends.select(F.col("drawing").alias("like"), F.col("first").alias("near")), "like")
    known = ends.join(others.select("drawing", "near", "likeness"), "drawing", "left")
    shared = F.col("first") != F.col("last")
    copy = F.when(image == F.col("first"), F.col("last")).otherwise(F.col("first"))
    named = images.join(known, "drawing").select(
        "source",
        "image_id",
        F.when(shared, copy).otherwise(F.col("near")).alias("like"),
        F.when(shared, F.lit(1.0)).otherwise(F.col("likeness")).alias("likeness"),
    )
    return named.where("like IS NOT NULL").select(
        "source", "image_id", F.col("like.source").alias("like_source"), F.col("like.image_id").alias("like_id"), "likeness"
    )
