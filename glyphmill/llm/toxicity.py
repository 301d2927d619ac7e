"""Toxicity scores from a linear classifier over character n-grams.

The features of a text are the distinct runs of 4, 6 and 8 bytes in it, hashed to a fixed number
of buckets; the longer ones reach past common word beginnings in any language. Each is scaled by its
naive Bayes log-count ratio: how much more common it is in toxic texts than in others. A logistic regression over the scaled features gives the score.

Defined results: a null or empty text scores the share of toxic texts seen in training;
repeated rows get equal scores; only ``doc_id`` and ``text`` are read, never a label,
language or source.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.llm.common import batch, labelled_sample, table

SIZES = (4, 6, 8)
BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
#: Buckets with a log-count ratio nearer to 0 hardly tell the classes apart and get no weight.
LEAST_RATIO = 0.7


@dataclass(frozen=True)
class Toxicity:
    weights: np.ndarray  # per bucket
    bias: float

    @cached_property
    def weighted(self) -> np.ndarray:
        return self.weights != 0

    def score(self, text: bytes) -> float:
        found = buckets(text)
        found = np.unique(found[self.weighted[found]])  # few buckets have a weight, so little is sorted
        return float(1 / (1 + np.exp(-(self.weights[found].sum(dtype=np.float64) + self.bias))))


def buckets(text: bytes) -> np.ndarray:
    """The buckets of the text's byte n-grams, lower-cased in A-Z, as often as they occur."""
    data = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint64)
    value, width, found = data, 1, [np.zeros(0, np.int64)]
    for size in SIZES:
        while width < size:  # runs of twice the width, or of as much more as is missing
            step = min(width, size - width)
            if len(value) <= step:
                return np.concatenate(found)
            value = (value[:-step] << np.uint64(8 * step)) | (value[step:] & np.uint64((1 << 8 * step) - 1))
            width += step
        found.append(((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).view(np.int64))
    return np.concatenate(found)


def ngrams(text: bytes) -> np.ndarray:
    """The distinct buckets of the text, in ascending order."""
    return np.unique(buckets(text)).astype(np.int32)


def train(documents: DataFrame, labels: DataFrame, most_texts: int = 4000, ridge: float = 1e-2, steps: int = 80) -> Toxicity:
    """A classifier from ``documents`` with a ``toxic`` label (1 or 0) that is not held out.

    At most ``most_texts`` labels are used, those with the smallest hash; that bounds what the
    fit holds. It runs in one task, and only the weights come to the driver. Without texts of both
    kinds every text scores 0.
    """
    picked = labelled_sample(documents, labels.where(~held_out(F.col("doc_id"))), "toxic", most_texts)

    schema = pa.schema([("weights", pa.binary()), ("bias", pa.float64())])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, toxic = [], []
        for part in batches:
            toxic += part.column("toxic").to_pylist()
            rows += [ngrams(text.as_py()) for text in part.column("text")]
        if len(set(toxic)) == 2:
            model = fit(rows, np.array(toxic, np.float64), ridge, steps)
            yield batch(schema, [model.weights.tobytes()], [model.bias])

    sample = picked.select("toxic", F.col("text").cast("binary").alias("text")).coalesce(1)
    found = sample.mapInArrow(fitted, "weights binary, bias double").first()
    return Toxicity(np.frombuffer(found.weights, np.float32), found.bias) if found else Toxicity(np.zeros(BUCKETS, np.float32), -50.0)


def fit(rows: list[np.ndarray], toxic: np.ndarray, ridge: float, steps: int) -> Toxicity:
    texts, bad = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for row, label in zip(rows, toxic):
        texts[row] += 1
        bad[row] += label
    ratio = np.log((bad + 1) / (toxic.sum() + 2)) - np.log((texts - bad + 1) / (len(toxic) - toxic.sum() + 2))
    ratio[(texts < 3) | (np.abs(ratio) < LEAST_RATIO)] = 0
    rows = [row[ratio[row] != 0] for row in rows]
    columns, owners = np.concatenate(rows), np.repeat(np.arange(len(rows), dtype=np.int32), [len(row) for row in rows])
    scale = ratio[columns].astype(np.float32)
    base = float(np.log(toxic.mean() / (1 - toxic.mean())))
    weights, bias = np.zeros(BUCKETS), base
    mean, square = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(owners, weights=weights[columns] * scale, minlength=len(rows)) + bias
        miss = toxic - 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
        gradient = np.append(np.bincount(columns, weights=miss[owners] * scale, minlength=BUCKETS) / len(rows) - ridge * weights, miss.mean())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        move = 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights + move[:-1], bias + move[-1]
    return Toxicity((weights * ratio).astype(np.float32), float(bias))


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept from training: the CRC-32 of its id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score(documents: DataFrame, model: Toxicity, threshold: float = 0.3) -> DataFrame:
    """All columns of ``documents`` but the text are left out; see the module for odd rows."""
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("score", pa.float64()), ("predicted", pa.int32())])
    shared = documents.sparkSession.sparkContext.broadcast(model)  # fixed size: BUCKETS weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            scores = np.array([shared.value.score(t or b"") for t in rows.column("text").to_pylist()], np.float64)
            yield batch(schema, rows.column("doc_id"), rows.column("held_out"), scores, (scores >= threshold).astype(np.int32))

    columns = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("binary").alias("text"))
    return columns.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")


def without_toxic(documents: DataFrame, model: Toxicity, threshold: float = 0.3) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more; all columns pass."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = rows.column(rows.schema.names.index("text")).cast(pa.binary()).to_pylist()
            yield rows.filter(pa.array([shared.value.score(t or b"") < threshold for t in texts], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every text of ``documents``, with a classifier from ``labels``."""
    documents = table(spark, folder, "documents")
    return score(documents, train(documents, table(spark, folder, "labels")))
