"""Substring dedup: passages that an earlier document already holds are cut out.

A window is a fixed number of consecutive words. A word goes if some window over it also
starts in a document with a smaller ``doc_id``. Few windows repeat, so a count-min sketch
first tells which may:

1. Each partition counts, in a sketch of its own, the anchors of its windows, once per document.
   A window's anchor is the smallest hash of the short word runs inside it, so equal windows
   have equal anchors, and an anchor's count is never below that of its windows. The sketches
   are summed.
2. Only windows with an anchor estimated in two or more documents are grouped, exactly, by their
   64-bit hash. The sketch can let too many through, never too few, so the result does not
   depend on its size.

Defined results: a null or empty text has no words; documents without an id neither lose
words nor make others lose any; rows that repeat an id do not count against each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.llm.common import batch, chunks, stored, table, text_key
from glyphmill.llm.words import mixed, window_hashes, word_hashes

#: Words per run from which anchors are chosen.
RUN = 8
#: Rows of the sketch, each with its own hash.
DEPTH = 3
#: Counters of a row that are sent and summed together.
SLICE = 1 << 18
#: Most counters per row, as a power of 2; three rows of bits then take 48 MB.
MOST_BITS = 27


def anchors(words: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window starts and the anchor of each window."""
    run = min(RUN, window)
    starts, hashes = window_hashes(words, bounds, run)
    least = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    least[starts] = hashes
    width, span = window - run + 1, 1
    while span < width:  # the smallest of a growing number of runs from each start
        step = min(span, width - span)
        least[:-step] = np.minimum(least[:-step], least[step:])
        span += step
    whole = np.diff(bounds)
    starts = np.arange(len(words))[np.arange(len(words)) <= np.repeat(bounds[1:] - window, whole)]
    return starts, least[starts]


def cells(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """The counter of each value in each row of the sketch."""
    return [mixed(values + np.uint64(row + 1)) >> np.uint64(64 - bits) for row in range(DEPTH)]


def sketch(documents: DataFrame, window: int, bits: int) -> list[np.ndarray]:
    """Per row of the merged sketch, one bit per counter: whether it reached 2."""
    counters = 1 << bits
    piece = min(SLICE, counters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros((DEPTH, counters), np.uint8)
        for rows in batches:
            for _, texts in chunks(rows.column("text").to_pylist()):
                words, bounds = word_hashes(texts)
                starts, found = anchors(words, bounds, window)
                owner = np.searchsorted(bounds, starts, "right").astype(np.uint64)
                fresh = np.unique(np.stack([owner, found])[:, np.append(True, (np.diff(found) != 0) | (np.diff(owner) != 0))] if len(found) else np.zeros((2, 0), np.uint64), axis=1)[1]
                for row, places in enumerate(cells(fresh, bits)):
                    places, times = np.unique(places, return_counts=True)
                    own[row, places] = np.minimum(own[row, places] + times, 2)
        packer = zstandard.ZstdCompressor(level=1)
        pieces = own.reshape(-1, piece)
        for k in np.flatnonzero(pieces.any(1)):
            yield pa.RecordBatch.from_pydict({"piece": pa.array([k], pa.int32()), "counts": [packer.compress(pieces[k].tobytes())]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for rows in batches:
            for k, counts in zip(rows.column("piece").to_pylist(), rows.column("counts").to_pylist()):
                counts = np.frombuffer(zstandard.decompress(counts), np.uint8)
                sums[k] = np.minimum(sums[k] + counts, 2) if k in sums else counts
        for k, counts in sums.items():
            yield pa.RecordBatch.from_pydict({"piece": pa.array([k], pa.int32()), "reached": [np.packbits(counts > 1).tobytes()]})

    counted = documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "piece int, counts binary")
    merged = np.zeros((DEPTH * counters // piece, max(1, piece // 8)), np.uint8)
    for row in counted.repartition("piece").mapInArrow(merge, "piece int, reached binary").toLocalIterator():
        merged[row.piece] = np.frombuffer(row.reached, np.uint8)
    return list(merged.reshape(DEPTH, -1))


def repeated_windows(documents: DataFrame, window: int, bits: int) -> DataFrame:
    """Windows (doc_id, text_hash, start) that also start in a document with a smaller id."""
    shared = documents.sparkSession.sparkContext.broadcast(sketch(documents, window, bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for first, texts in chunks(rows.column("text").to_pylist()):
                words, bounds = word_hashes(texts)
                starts, found = anchors(words, bounds, window)
                maybe = np.ones(len(found), bool)
                for reached, places in zip(shared.value, cells(found, bits)):
                    maybe &= (reached[places >> np.uint64(3)] >> (7 - (places & np.uint64(7))).astype(np.uint8)) & 1 > 0
                starts = starts[maybe]
                owner = np.searchsorted(bounds, starts, "right") - 1
                _, hashes = window_hashes(words, bounds, window)
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id").take(pa.array(first + owner)), rows.column("text_hash").take(pa.array(first + owner)),
                    pa.array((starts - bounds[owner]).astype(np.int32)), pa.array(hashes[maybe].view(np.int64)),
                ], ["doc_id", "text_hash", "start", "window"])

    texts = documents.where("doc_id is not null").select(*text_key(), F.col("text").cast("binary").alias("text"))
    found = stored(texts.mapInArrow(run, "doc_id long, text_hash long, start int, window long"), "windows")
    first = found.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("times")).where("times > 1")
    return found.join(first.select("window", "first_id"), "window").where("doc_id > first_id").select("doc_id", "text_hash", "start")


def without_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """Per document: doc_id, its words, how many are removed, and ``kept``, the others joined by spaces."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_BITS, max(10, (size // 16).bit_length()))
    found = repeated_windows(documents, window, bits).groupBy("doc_id", "text_hash").agg(F.collect_list("start").alias("starts"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            counts, removed, kept = [], [], []
            for k, text in enumerate(rows.column("text").to_pylist()):
                words = (text or b"").split()
                starts = rows.column("starts")[k]
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, np.int32)
                    places = starts.values.to_numpy()
                    np.add.at(edges, places, 1)
                    np.add.at(edges, places + window, -1)
                    stay = np.cumsum(edges[:-1]) == 0
                else:
                    stay = np.ones(len(words), bool)
                counts.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join(compress(words, stay.tolist()) if removed[-1] else words))
            yield batch(schema, rows.column("doc_id"), counts, removed, kept)

    texts = documents.select(*text_key(), F.col("text").cast("binary").alias("text"))
    return texts.join(found, ["doc_id", "text_hash"], "left").select("doc_id", "text", "starts").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept binary")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without their repeated 50-word passages, as counts and a digest."""
    kept = without_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
