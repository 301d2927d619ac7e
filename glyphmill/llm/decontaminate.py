"""Benchmark decontamination: documents that hold passages of test items, even with words replaced.

Spaced seeds find the places to look at. A seed hashes the words at the 1s of a mask and
ignores those at the 0s, so a replaced word spoils only the seeds that look at it. Seeds of
items and documents are joined; around each hit the item is laid along the document and the
best stretch is scored, equal words minus unequal ones. From ``least`` on it is a leak; for short
items, seven tenths of their words are enough. Items shorter than a mask are looked for as a whole.
Each hit takes along only the words that the item is laid on, so a long text with many hits stays small.

Words are runs of letters and digits in lower case. Defined results: null and empty texts
never match; items with fewer than five words are too short to tell; repeated rows match alike. Everything is built-in Spark SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.llm.common import sent, stored, table, text_key, with_key

MASKS = ("1101100101", "1011010011", "1110010101")
SPAN = max(map(len, MASKS))
#: Items with fewer words occur by chance.
SHORTEST = 5


def words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def seeds(rows: DataFrame) -> DataFrame:
    """``rows`` with an array column ``words``: one row per position and mask, with its ``seed``."""
    placed = rows.where(F.size("words") >= SPAN).select("*", F.explode(F.sequence(F.lit(0), F.size("words") - SPAN)).alias("position"))
    each = [F.xxhash64(F.lit(k), *(F.get("words", F.col("position") + i) for i, bit in enumerate(mask) if bit == "1")) for k, mask in enumerate(MASKS)]
    return placed.select("*", F.explode(F.array(*each)).alias("seed"))


def whole_seeds(rows: DataFrame, length: int) -> DataFrame:
    """As :func:`seeds`, for each run of ``length`` words, hashed as a whole."""
    placed = rows.where(F.size("words") >= length).select("*", F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("position"))
    return placed.select("*", F.xxhash64(F.lit(-length), *(F.get("words", F.col("position") + i) for i in range(length))).alias("seed"))


def enough(n_words: Column, least: int) -> Column:
    """The least score of a leak, for an item of so many words."""
    return F.when(n_words < SPAN, n_words).otherwise(F.least(F.lit(least), F.ceil(n_words * 7 / 10)))


def beneath(text: str, shift: Column, length: Column) -> Column:
    """The words of ``text`` under an item of ``length`` words that is laid on it from word ``shift`` on."""
    return F.slice(text, F.greatest(shift, F.lit(0)) + 1, length + F.least(shift, F.lit(0)))


def overlap(item: str, text: str, shift: Column) -> Column:
    """The best stretch of ``item`` laid along ``text`` from word ``shift`` on: equal minus unequal words."""
    same = F.transform(item, lambda word, i: F.when(word == F.get(text, i + shift), 1).otherwise(-1))
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"))

    def step(state: Column, gain: Column) -> Column:
        now = F.greatest(state["now"] + gain, F.lit(0))
        return F.struct(now.alias("now"), F.greatest(state["best"], now).alias("best"))

    return F.aggregate(same, start, step, lambda state: state["best"])


def leaks(documents: DataFrame, benchmark: DataFrame, least: int = 12, most_seeds: int = 1_000_000) -> DataFrame:
    """Pairs of a document and an item it holds: doc_id, text_hash, item_id, overlap.

    The items' seeds are sent to all tasks in blocks of about ``most_seeds``, each joined to all documents,
    so that what is broadcast is bounded however large the benchmark is.
    """
    items = stored(benchmark.where("text is not null").select("item_id", F.xxhash64("item_id", "text").alias("item"), words("text").alias("item_words")).distinct(), "items")
    own = items.select("item", F.col("item_words").alias("words"))
    sizes = own.select(F.size("words").alias("size")).where(F.col("size").between(SHORTEST, SPAN - 1)).distinct()
    short = sorted(row["size"] for row in sizes.collect())
    every = [seeds(own), *(whole_seeds(own.where(F.size("words") == length), length) for length in short)]
    known = stored(reduce(DataFrame.unionByName, every).select("seed", "item", F.col("position").alias("item_position"), F.size("words").alias("length")).distinct(), "item-seeds")
    blocks = max(1, -(-known.count() // most_seeds))
    texts = documents.where("text is not null").select(*text_key(), words("text").alias("words"))
    block = F.pmod(F.xxhash64("item", "item_position"), F.lit(blocks))
    looked_up = [seeds(texts), *(whole_seeds(texts, length) for length in short)]
    hits = [some.join(F.broadcast(known.where(block == k)), "seed") for k in range(blocks) for some in looked_up]
    shift = F.col("position") - F.col("item_position")
    places = [some.select("doc_id", "text_hash", "item", F.least(shift, F.lit(0)).alias("shift"), beneath("words", shift, F.col("length")).alias("words")) for some in hits]
    found = reduce(DataFrame.unionByName, places).join(items, "item")
    scored = found.select("doc_id", "text_hash", "item_id", enough(F.size("item_words"), least).alias("enough"), overlap("item_words", "words", F.col("shift")).alias("overlap"))
    return scored.where(F.col("overlap") >= F.col("enough")).groupBy("doc_id", "text_hash", "item_id").agg(F.max("overlap").alias("overlap"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage.

    The leaks are stored first, so that their number is known and the texts needn't be shuffled to drop them.
    """
    found = stored(leaks(documents, benchmark).select(F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash")).distinct(), "leaks")
    same = F.col("doc_id").eqNullSafe(F.col("leak_id")) & (F.col("text_hash") == F.col("leak_hash"))
    return with_key(documents).join(sent(found), same, "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of ``benchmark``, with the item and the overlap in words."""
    return leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select("doc_id", "item_id", "overlap")
