"""Phrases whose words stand together much more often than apart, for each language.

1. Words are counted and ranked by frequency; those below the least count can't be in a phrase.
2. Two frequent runs of k words that overlap in all but their outer words make a run of k + 1
   words. Their two ranks are the run's address in a square that is cut into tiles. Frequent
   runs crowd into a few tiles, which are counted in a dense array (``numpy.bincount``); the
   addresses in all other tiles are sorted and counted.
3. Counts of all tasks are added up, and the frequent runs are ranked and paired again, up to
   the longest phrase.
4. A phrase is scored by its weakest cut: twice its count by the counts of both parts, in
   millionths. A phrase that mostly occurs within one longer phrase is dropped.

Ranks go to the tasks in blocks of bounded size. If there are more ranks than a block holds,
the texts are read once for each pair of blocks, and nothing is left out.

Defined results: words are split at spaces and tabs, phrases also end at ``. , ; : ! ?`` and
at line ends; A-Z count as a-z; a null language is ``und``; null and empty texts have no words;
each repeated row counts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphmill.llm.common import batch, chunks, stored, table
from glyphmill.llm.words import BYTES, mixed, run_hashes

LONGEST = 4
#: Texts are counted in groups of about this many bytes.
TEXT_BYTES = 1 << 20
#: Most ranks sent to the tasks at once, at 16 bytes each.
MOST_RANKS = 1 << 21
#: A tile holds the pairs of this many ranks with as many others.
TILE = 1 << 10
#: Addresses that a task holds before it counts them.
HELD = 1 << 19

SPACE, END = 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = SPACE
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = END


@dataclass(frozen=True)
class Words:
    """All words of some texts in order: their bytes, text, piece between phrase ends, and key."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    pieces: np.ndarray
    keys: np.ndarray

    def runs(self, length: int) -> np.ndarray:
        """The key of each word's run of ``length`` words, whether or not it stays in one piece."""
        keys = self.keys
        for _ in range(1, length):
            keys = longer(keys[:-1], keys[1:])
        return keys

    def whole(self, length: int) -> np.ndarray:
        """Whether each word's run of ``length`` words stays in one piece."""
        return self.pieces[: max(0, len(self.pieces) - length + 1)] == self.pieces[length - 1 :]


def longer(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The key of the run that two runs make which overlap in all but their outer words."""
    return mixed(first * np.uint64(0x9E3779B97F4A7C15) + mixed(second))


def words_of(texts: list[bytes], langs: list[str]) -> Words:
    data = (b"\n".join(texts) + b"\n").lower()
    codes = np.frombuffer(data, np.uint8)
    kinds = KINDS[codes]
    edges = np.diff(np.concatenate(([False], kinds == 0)).view(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    bounds = np.cumsum([0] + [len(text) + 1 for text in texts])
    owners = np.searchsorted(bounds, starts, "right") - 1
    names = {lang: run_hashes(BYTES[np.frombuffer(lang.encode() + b" ", np.uint8)], np.array([0]), np.array([len(lang.encode()) + 1]))[0] for lang in set(langs)}
    own = np.array([names[lang] for lang in langs], np.uint64)
    keys = mixed(run_hashes(BYTES[codes], starts, ends) ^ own[owners])
    return Words(data, starts, ends, owners, np.cumsum(kinds == END)[starts], keys)


def texts_with_language(documents: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return documents.where("text is not null").select(lang.alias("lang"), F.col("text").cast("binary").alias("text"))


def word_counts(documents: DataFrame) -> DataFrame:
    """key, lang, word and n of every distinct word of a language."""
    schema = pa.schema([("key", pa.int64()), ("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            langs = rows.column("lang").to_pylist()
            for first, texts in chunks(rows.column("text").to_pylist(), TEXT_BYTES):
                words = words_of(texts, langs[first : first + len(texts)])
                keys, at, n = np.unique(words.keys, return_index=True, return_counts=True)
                found = [words.data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
                yield batch(schema, keys.view(np.int64), [langs[first + k] for k in words.texts[at].tolist()], found, n)

    counted = texts_with_language(documents).mapInArrow(run, "key long, lang string, word binary, n long")
    return counted.groupBy("key", "lang", F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n"))


def ranked(runs: DataFrame) -> DataFrame:
    """``runs`` with their ``rank`` by falling ``n``, from 0; stored.

    The rows are sorted and written once with their places; a place's rank is its place in its
    part and the rows of all parts before, so no task holds more than its part.
    """
    ordered = runs.orderBy(F.desc("n"), "key").withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id())
    placed = stored(ordered, "ordered-runs")
    sizes = placed.groupBy("part").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("part", (before - F.col("first")).alias("offset"))
    return placed.join(offsets, "part").withColumn("rank", F.col("place") + F.col("offset")).drop("part", "place", "offset")


def rank_block(runs: DataFrame, first: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys, ascending, and ranks of at most ``MOST_RANKS`` runs from rank ``first`` on."""
    found = runs.where(F.col("rank").between(first, first + MOST_RANKS - 1)).select("key", "rank").toArrow()
    keys, ranks = found["key"].to_numpy().view(np.uint64), found["rank"].to_numpy()
    order = np.argsort(keys)
    return keys[order], ranks[order]


def rank_of(keys: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The rank of each key, -1 if it is not among the known ones."""
    names, ranks = known
    if not len(names):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(names, keys), len(names) - 1)
    return np.where(names[at] == keys, ranks[at], -1)


def tile_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of ranks and how often each occurs, counted tile by tile."""
    across = int(right.max(initial=0)) // TILE + 1
    tiles = (left // TILE) * across + right // TILE
    address = tiles * TILE**2 + (left % TILE) * TILE + right % TILE
    names, sizes = np.unique(tiles, return_counts=True)
    found, counts = [], []
    dense = names[sizes * 8 >= TILE**2]
    for tile in dense:
        n = np.bincount(address[tiles == tile] - tile * TILE**2, minlength=TILE**2)
        found.append(np.flatnonzero(n) + tile * TILE**2)
        counts.append(n[n > 0])
    rest, n = np.unique(address[~np.isin(tiles, dense)] if len(dense) else address, return_counts=True)
    address, counts = np.concatenate([*found, rest]), np.concatenate([*counts, n])
    tiles, inside = address // TILE**2, address % TILE**2
    return tiles // across * TILE + inside // TILE, tiles % across * TILE + inside % TILE, counts


def pair_counts(documents: DataFrame, runs: DataFrame, length: int, least: int) -> DataFrame:
    """left, right (ranks of ``runs`` of ``length`` words) and n of each frequent longer run."""
    schema = pa.schema([("left", pa.int64()), ("right", pa.int64()), ("n", pa.int64())])
    context = documents.sparkSession.sparkContext
    highest = runs.agg(F.max("rank")).first()[0]
    blocks = [context.broadcast(rank_block(runs, first)) for first in range(0, (highest or 0) + 1, MOST_RANKS)]

    def counted(one, other):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for rows in batches:
                langs = rows.column("lang").to_pylist()
                for first, texts in chunks(rows.column("text").to_pylist(), TEXT_BYTES):
                    words = words_of(texts, langs[first : first + len(texts)])
                    keys = words.runs(length)
                    left = rank_of(keys, one.value)
                    right = left if one is other else rank_of(keys, other.value)
                    left, right = left[:-1], right[1:]
                    both = words.whole(length + 1) & (left >= 0) & (right >= 0)
                    held.append((left[both], right[both]))
                    size += len(held[-1][0])
                    if size >= HELD:
                        yield batch(schema, *tile_counts(*map(np.concatenate, zip(*held))))
                        held, size = [], 0
            if size:
                yield batch(schema, *tile_counts(*map(np.concatenate, zip(*held))))

        return texts_with_language(documents).mapInArrow(run, "left long, right long, n long")

    found = reduce(DataFrame.unionByName, [counted(one, other) for one in blocks for other in blocks])
    return found.groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def joined_runs(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """The longer runs of ``pairs``, with columns as in ``runs`` and the ranks of both parts."""
    schema = pa.schema([("key", pa.int64()), ("left", pa.int64()), ("right", pa.int64())])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            keys = longer(*(rows.column(c).to_numpy().view(np.uint64) for c in ("left_key", "right_key")))
            yield batch(schema, keys.view(np.int64), rows.column("left"), rows.column("right"))

    first = runs.select(F.col("rank").alias("left"), F.col("key").alias("left_key"), "lang", "phrase", "heads")
    second = runs.select(F.col("rank").alias("right"), F.col("key").alias("right_key"), F.col("last").alias("last"), "tails")
    both = stored(pairs.join(first, "left").join(second, "right"), "paired-runs")
    keys = both.select("left_key", "right_key", "left", "right").mapInArrow(keyed, "key long, left long, right long")
    own = F.array("n")
    return both.join(keys, ["left", "right"]).select(
        "key", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n", "left", "right",
        F.concat("heads", own).alias("heads"), F.concat("tails", own).alias("tails"),
    )


def weakest_cut(length: int) -> Column:
    """(score, words before the cut, l, r) of the cut with the lowest score."""
    cuts = []
    for k in range(1, length):
        l, r = F.col("heads")[k - 1], F.col("tails")[length - k - 1]
        score = F.expr(f"CAST(2000000 AS DECIMAL(8,0)) * CAST(n AS DECIMAL(20,0)) DIV CAST(heads[{k - 1}] + tails[{length - k - 1}] AS DECIMAL(20,0))")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r")))
    return F.array_min(F.array(*cuts))


def phrases(documents: DataFrame, least: int = 30, most: int = 2000, covered: int = 80) -> DataFrame:
    """Each language's ``most`` best phrases of two to four words with at least ``least`` occurrences.

    A phrase is dropped if a longer one holds ``covered`` percent of its occurrences. Of the longer
    phrases around it, those with one more word have the most, so only these are asked.

    Columns: lang, rank (from 1), phrase, a (its count), l and r (of the parts at its weakest
    cut), n (all words of the language) and score.
    """
    counts = stored(word_counts(documents), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.where(F.col("n") >= least)
    runs = ranked(frequent.select("key", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n", F.array("n").alias("heads"), F.array("n").alias("tails")))
    levels = []
    for length in range(2, LONGEST + 1):
        runs = ranked(joined_runs(pair_counts(documents, runs, length - 1, least), runs))
        levels.append(runs)
    scored = []
    for length, (own, longer_runs) in enumerate(zip(levels, [*levels[1:], None]), 2):
        rows = own.select("rank", "lang", "phrase", "n", weakest_cut(length).alias("cut"))
        if longer_runs is not None:
            parts = longer_runs.select(F.explode(F.array("left", "right")).alias("rank"), F.col("n").alias("longer"))
            around = parts.groupBy("rank").agg(F.max("longer").alias("longer"))
            rows = rows.join(around, "rank", "left").where(F.expr(f"longer IS NULL OR longer * 100 < n * {covered}")).drop("longer")
        scored.append(rows)
    every = reduce(DataFrame.unionByName, scored)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    rows = every.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best).cast("long"))
    return rows.where(F.col("rank") <= most).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of each language of ``documents``."""
    return phrases(table(spark, folder, "documents"))
