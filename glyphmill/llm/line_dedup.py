"""Line dedup: runs of lines that already occurred are deleted, wherever they start.

A repeated run goes when it has ``run`` lines or more, or fewer lines that hold ``words`` words or
more together. Long passages therefore go even when they are a single line or a whole document, and
short common lines, such as headings and notices, stay where they stand alone. Places whose line
occurs nowhere else are dropped first. At the others, every window that is long enough by one of
the two measures is grouped by its line hashes, and windows that equal an earlier one are deleted,
which takes the repeated run as far as it goes in both directions. The first occurrence, by
``doc_id``, text hash and place, stays.

A word is a run of characters other than white space; in Chinese and Japanese, which put no spaces
between words, each character counts as one.

Defined results: a null text stays null; rows equal in ``doc_id`` and text count as one document
and get the same result; rows without an id come before all others; other columns pass unchanged.
Everything is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.llm.common import stored, table, text_key, with_key

UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
WORD = rf"[{UNSPACED}]|[^\s{UNSPACED}]+"


def repeated_runs(documents: DataFrame, run: int, words: int) -> DataFrame:
    """Per document with repeats (doc_id, text_hash): ``gone``, the places of its lines that occurred before."""
    lines = F.split("text", "\n")
    hashes = F.transform(lines, lambda line: F.xxhash64(line))
    sizes = F.transform(lines, lambda line: F.least(F.regexp_count(line, F.lit(WORD)), F.lit(words)))
    texts = stored(documents.where("text is not null").select(*text_key(), hashes.alias("lines"), sizes.alias("sizes")).distinct(), "line-hashes")
    common = stored(texts.select(F.explode("lines").alias("line")).groupBy("line").count().where("count > 1").select("line"), "common-lines")
    starts = texts.select("doc_id", "text_hash", "lines", "sizes", F.posexplode("lines").alias("start", "line"))
    ahead = [F.slice(name, F.col("start") + 1, run).alias(name) for name in ("lines", "sizes")]
    starts = starts.select("doc_id", "text_hash", "start", "line", *ahead).join(common, "line", "left_semi")

    def counts(length):
        held = F.slice("sizes", 1, length)
        enough = (length == run) | (F.aggregate(held, F.lit(0), lambda total, size: total + size) >= words)
        # Lines that are long enough alone are windows of their own, so a window of only such lines adds nothing.
        return enough & ((length == 1) | (F.array_min(held) < words))

    lengths = F.filter(F.sequence(F.lit(1), F.size("lines")), counts)
    windows = starts.select("doc_id", "text_hash", "start", "lines", F.explode(lengths).alias("length"))
    windows = stored(windows.select("doc_id", "text_hash", "start", F.slice("lines", F.lit(1), F.col("length")).alias("window")), "line-windows")
    place = F.struct("doc_id", "text_hash", "start")
    first = stored(windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times"), "first-windows")
    later = windows.join(first, "window").where(place > F.col("first"))
    covered = F.sequence("start", F.col("start") + F.size("window") - 1)
    return later.groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list(covered)).alias("gone"))


def without_repeats(documents: DataFrame, run: int = 3, words: int = 15) -> DataFrame:
    """``documents`` with repeated runs of lines cut from ``text``; adds n_lines and n_removed_lines."""
    found = repeated_runs(documents, run, words).select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), "gone")
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    joined = with_key(documents).join(found, same, "left").select("row", "gone", F.split(F.col("row")["text"], "\n").alias("lines"))
    stay = F.when(F.col("gone").isNotNull(), F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone"))
    joined = joined.withColumn("stay", stay)
    text = F.when(F.col("stay").isNull(), F.col("row")["text"]).otherwise(F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n"))
    n_lines = F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).cast("long")
    removed = F.coalesce(F.size("lines") - F.when(F.col("stay").isNotNull(), F.size("stay")), F.lit(0)).cast("long")
    own = [(text if c == "text" else F.col("row")[c]).alias(c) for c in documents.columns]
    return joined.select(*own, n_lines.alias("n_lines"), removed.alias("n_removed_lines"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without the runs of lines that occurred before."""
    return without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
