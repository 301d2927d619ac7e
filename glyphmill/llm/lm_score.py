"""Stupid-backoff language-model scores from n-gram counts of the whole corpus.

The score of a word is count(n-gram) / count(its first n - 1 words) for the longest n-gram that
occurs at least ``least`` times, times 0.4 per word given up; a document's score is the sum of
the logarithms.

Counts are joined, not looked up in one place. Documents are dealt into blocks. A block sends each
of its distinct n-grams once, with its count, to the part of the count table that owns the
hash; the part sums the counts and sends the totals back to the blocks that asked. N-grams travel
as sorted arrays of 64-bit hashes. Blocks and parts have a bounded size, and their number
grows with the corpus.

Defined results: a null or empty text has no words and the scores 0 and null; rows that repeat
count each time; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.llm.common import batch, stored, table
from glyphmill.llm.words import mixed, window_hashes, word_hashes

BACKOFF = np.log(0.4)
#: Bytes of text in a block, on average.
BLOCK_BYTES = 8 << 20


def packed(values: np.ndarray) -> bytes:
    """An array, compressed; sorted keys are kept as differences, byte by byte."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def ngrams(texts: list[bytes], order: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Word bounds of the texts, and for n = 1 .. ``order`` the starts and hashes of all n-grams."""
    words, bounds = word_hashes(texts)
    found = [window_hashes(words, bounds, n) for n in range(1, order + 1)]
    return bounds, [(starts, mixed(hashes + np.uint64(n))) for n, (starts, hashes) in enumerate(found)]


def scores(documents: DataFrame, order: int = 2, least: int = 2) -> DataFrame:
    """doc_id, n_words, log_score (sum) and mean_log_score of each document."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    dealt = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))

    def keys_of(texts: list[bytes]) -> tuple:
        bounds, found = ngrams(texts, order)
        keys, inverse, counts = np.unique(np.concatenate([h for _, h in found]), return_inverse=True, return_counts=True)
        # A part owns a range of hashes, so the sorted keys of a part are neighbours.
        cuts = np.searchsorted(keys, np.array([(part << 64) // blocks for part in range(1, blocks)], np.uint64))
        return bounds, found, keys, inverse, counts, [0, *cuts.tolist(), len(keys)]

    def asked(rows: pa.Table) -> pa.Table:
        _, _, keys, _, counts, cuts = keys_of(rows.column("text").to_pylist())
        spans = [(part, a, b) for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        block = rows.column("block")[0].as_py()
        gaps = [np.diff(keys[a:b], prepend=np.uint64(0)) for _, a, b in spans]
        return pa.table({
            "part": pa.array([p for p, _, _ in spans], pa.int64()), "block": pa.array([block] * len(spans), pa.int64()),
            "keys": pa.array([packed(g) for g in gaps], pa.binary()), "counts": pa.array([packed(counts[a:b].astype(np.uint32)) for _, a, b in spans], pa.binary()),
        })

    def summed(rows: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(k, np.uint64), dtype=np.uint64) for k in rows.column("keys").to_pylist()]
        counts = np.concatenate([unpacked(c, np.uint32) for c in rows.column("counts").to_pylist()])
        _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(inverse, weights=counts)[inverse].astype(np.uint64)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        return pa.table({"part": rows.column("part"), "block": rows.column("block"), "totals": pa.array([packed(t) for t in np.split(totals, ends)], pa.binary())})

    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("log_sum", pa.float64()), ("single", pa.int64())])

    def scored(rows: pa.Table, answers: pa.Table) -> pa.Table:
        bounds, found, keys, inverse, _, _ = keys_of(rows.column("text").to_pylist())
        answers = answers.sort_by("part").column("totals").to_pylist()
        totals = np.concatenate([unpacked(a, np.uint64) for a in answers]).astype(np.float64)[inverse] if answers else np.zeros(0)
        counts = np.split(totals, np.cumsum([len(h) for _, h in found])[:-1])
        value, single = np.log(counts[0]), np.ones(len(counts[0]), bool)
        for n in range(1, order):  # the longer n-gram decides where it is frequent enough
            starts, shorter = found[n][0], np.zeros(len(single))
            shorter[found[n - 1][0]] = counts[n - 1]
            seen = counts[n] >= least
            last = starts + n
            value[last] = np.where(seen, np.log(counts[n] / shorter[starts]), value[last] + BACKOFF)
            single[last] &= ~seen
        sums = [np.diff(np.concatenate(([0], np.cumsum(v)))[bounds]) for v in (value, single)]
        return pa.Table.from_batches([batch(schema, rows.column("doc_id").combine_chunks(), np.diff(bounds), sums[0], sums[1].astype(np.int64))])

    by_block = dealt.groupBy("block")
    requests = by_block.applyInArrow(asked, "part long, block long, keys binary, counts binary")
    answers = requests.groupBy("part").applyInArrow(summed, "part long, block long, totals binary")
    result = stored(by_block.cogroup(answers.groupBy("block")).applyInArrow(scored, "doc_id long, n_words long, log_sum double, single long"), "scores")
    total = result.agg(F.sum("n_words")).first()[0] or 1
    log_score = F.col("log_sum") - F.col("single") * F.log(F.lit(float(max(total, 1))))
    return result.select("doc_id", "n_words", log_score.alias("log_score"), F.when(F.col("n_words") > 0, log_score / F.col("n_words")).alias("mean_log_score"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every text of ``documents`` under the bigram counts of them all."""
    return scores(table(spark, folder, "documents"))
