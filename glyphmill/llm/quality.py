"""Quality rules: counts of each text, and the share of it that reads as content.

Every line of a text gets a label, content or boilerplate, from a linear-chain conditional
random field (Viterbi decoding); a text stays if enough of its characters are content.

Defined results: a null or empty text has no words, fails the base rules and goes; repeated
rows get equal results; only ``doc_id`` and ``text`` are read, so other columns may have any name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.llm.common import batch, chunks, labelled_sample, table
from glyphmill.llm.crf import CONTENT, Crf, fit
from glyphmill.llm.words import window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"
ENDINGS = (".", "!", "?", ":", ";", "…", '"', "”", "»")
#: Longest sequence of lines used in training; longer texts give several sequences.
TRAIN_LINES = 64


def line_features(lines: list[str]) -> np.ndarray:
    """One row per line, each value from 0 to 1.

    In order: constant, upper-case share of the letters, symbol share, digit share,
    exclamation marks per word, share of words that repeat the word before or an earlier one
    of the line, ends like a sentence, length, equal to an earlier line, no word at all.
    """
    seen: set[str] = set()
    rows = []
    for line in lines:
        words = line.split()
        n, size = max(1, len(words)), max(1, len(line))
        upper = sum(map(str.isupper, words)) / n
        symbols = sum(map(line.count, SYMBOLS))
        digits = len(re.findall("[0-9]", line))
        rows.append((
            1.0, upper, min(1.0, symbols / n), digits / size, min(1.0, line.count("!") / n), 1 - len(set(words)) / n if words else 0.0,
            float(line.rstrip().endswith(ENDINGS)), min(1.0, size / 400), float(bool(words) and line in seen), float(not words),
        ))
        seen.add(line)
    return np.array(rows, np.float64).reshape(-1, 10)


def content_share(text: str, model: Crf) -> float:
    """Share of the text's characters that lie in lines labelled as content."""
    lines = text.split("\n")
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    return float(sizes[model.decode(line_features(lines)) == CONTENT].sum() / max(1, sizes.sum()))


def train(documents: DataFrame, labels: DataFrame, most_texts: int = 4000) -> Crf:
    """A field learned from ``documents`` with a ``quality`` label (1 good, 0 poor).

    At most ``most_texts`` labels are used, those with the smallest hash. Labels exist for
    texts, not for lines: at first every line takes its text's label. A first fit then
    tells which lines of poor texts read as content; they are relabelled for the second fit.
    Without texts of both kinds every line counts as content.
    """
    picked = labelled_sample(documents, labels, "quality", most_texts)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            matrices = [line_features(t.split("\n")) for t in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"quality": rows.column("quality"), "lines": [m.astype(np.float32).tobytes() for m in matrices]})

    found = picked.mapInArrow(features, "quality int, lines binary").toPandas()
    if found["quality"].nunique() < 2:
        return Crf(np.array([1.0] + [0.0] * 9), np.zeros((2, 2)))
    sequences, labels = [], []
    for quality, lines in zip(found["quality"], found["lines"]):
        matrix = np.frombuffer(lines, np.float32).reshape(-1, 10).astype(np.float64)
        for start in range(0, len(matrix), TRAIN_LINES):
            sequences.append(matrix[start : start + TRAIN_LINES])
            labels.append(np.full(len(sequences[-1]), int(quality > 0)))
    single = fit([row for s in sequences for row in np.split(s, len(s))], [row for l in labels for row in np.split(l, len(l))], steps=150)
    labels = [np.maximum(l, s @ single.weights > 0).astype(np.int64) for s, l in zip(sequences, labels)]
    return fit(sequences, labels)


def score(documents: DataFrame, model: Crf, least_content: float = 0.5, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Counts, base rules and verdict of each text.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated`` percent
    of them in 8-word windows that occur twice or more. ``kept``: the base rules hold and the
    content share is at least ``least_content``.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("content_share", pa.float64()),
    ])

    def repeated(words: np.ndarray) -> int:
        starts, windows = window_hashes(words, np.array([0, len(words)]), 8)
        _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
        if len(counts) == len(windows):
            return 0
        again = starts[counts[inverse] > 1]
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, again, 1)
        np.add.at(edges, again + 8, -1)
        return int((np.cumsum(edges) > 0).sum())

    def measured(text: bytes, words: np.ndarray) -> tuple:
        plain = text.decode("utf-8", "replace")
        lines = [line for line in plain.split("\n") if line.strip(WHITE)]
        repeats = repeated(words)
        failed = len(words) < least_words or 100 * repeats > most_repeated * len(words)
        share = content_share(plain, model) if len(words) else 0.0
        return (
            len(words), len(plain) - sum(map(plain.count, WHITE)), sum(map(plain.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeats, failed, not failed and share >= least_content, share,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = []
            for _, texts in chunks(rows.column("text").to_pylist()):
                words, bounds = word_hashes(texts)
                found += [measured(t, words[a:b]) for t, a, b in zip(texts, bounds, bounds[1:])]
            yield batch(schema, rows.column("doc_id"), *(list(c) for c in zip(*found))) if found else batch(schema, *[[]] * len(schema))

    out = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, content_share double"
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, out)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every text of ``documents``, with a model from ``labels``."""
    documents = table(spark, folder, "documents")
    return score(documents, train(documents, table(spark, folder, "labels")))
