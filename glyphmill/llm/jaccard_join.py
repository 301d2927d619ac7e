"""Similarity join of documents on their 4-word shingles, by grouped prefixes.

Two documents are linked if their shingle sets have a Jaccard similarity of at least 0.85, and
links join documents into components.

1. Documents with equal sets form one class; the rest works on classes.
2. A set that links with another shares all but a few of its shingles with it. So a set goes no
   further unless nearly all of its shingles occur in others. A first pass tests this on a fixed
   quarter of all hash values, where the same few may miss; only what passes is read in full.
3. A set's shingles are ordered from rare to common. Linked sets have a shingle in common among
   the first few, the prefix. Sets with equal prefixes and sizes are collapsed into one group.
4. Groups that share a prefix shingle share a bucket. One group of each bucket is compared with
   the others first: pairs of groups are filtered by size and by how many of their shingles
   occur elsewhere, then expanded to their members and confirmed on the full sets.
5. A bucket whose members are now one component is done. In the others, members outside the
   largest component are compared with all, in blocks of bounded size that return only links.

A group of copies therefore costs a few comparisons for each member, and no table of its pairs
is made. A shingle that many documents hold comes to its task once for each batch of documents.

Defined results: a document without words or text is linked with nothing; one without an id has
no component; rows that repeat an id are judged by their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphmill.llm.common import batch, chunks, stored, table, text_key
from glyphmill.llm.components import components
from glyphmill.llm.near_dedup import shingle_sets
from glyphmill.llm.postings import POSTINGS, holders, postings
from glyphmill.llm.words import mixed

SHINGLE = 4
#: The first pass looks at shingles whose hash is below this: a quarter of all.
TESTED = np.uint64(1 << 62)
#: Of these it keeps 48 bits. Should two be equal by chance, a set passes that need not.
CUT_BITS = np.uint64(14)
#: So many times, one group of each bucket is compared with all others, before the rest is compared in blocks.
CENTRE_TURNS = 2
#: Most sets, and about the most shingles, on either side of a block.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 20
#: Bits that stand for a set where two sets are compared roughly.
BITS = 2048


def texts_of(documents: DataFrame) -> DataFrame:
    return documents.select(*text_key(), F.col("text").cast("binary").alias("text"))


def tested(shingles: np.ndarray) -> np.ndarray:
    """The part of a set that the first pass looks at."""
    return np.unique(shingles[: np.searchsorted(shingles, TESTED)] >> CUT_BITS)


def outlines(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_shingles, tested (shingles in the first pass) and class (null if empty)."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("tested", pa.int64()), ("class", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sizes, looked_at, classes = [], [], []
            for _, texts in chunks(rows.column("text").to_pylist()):
                for s in shingle_sets(texts, SHINGLE):
                    sizes.append(len(s))
                    looked_at.append(len(tested(s)))
                    classes.append(s.sum(dtype=np.uint64).tobytes() + mixed(s).sum(dtype=np.uint64).tobytes() if len(s) else None)
            yield batch(schema, rows.column("doc_id"), rows.column("text_hash"), sizes, looked_at, classes)

    return texts_of(documents).mapInArrow(run, "doc_id long, text_hash long, n_shingles long, tested long, class binary")


def tested_repeats(documents: DataFrame) -> DataFrame:
    """text_hash and how many of the text's tested shingles occur in another text too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sets = [tested(s) for _, texts in chunks(rows.column("text").to_pylist()) for s in shingle_sets(texts, SHINGLE)]
            yield postings(rows.column("text_hash").to_numpy(), sets)

    found = texts_of(documents).where("doc_id is not null").mapInArrow(run, POSTINGS)
    own = Window.partitionBy("shingle")
    highest = F.coalesce(F.array_max("others"), "holder")
    ends = found.select("holder", "others", F.min("holder").over(own).alias("low"), F.max(highest).over(own).alias("high"))
    return ends.where("low != high").select(holders().alias("text_hash")).groupBy("text_hash").agg(F.count("*").alias("repeats"))


def may_miss(size: Column, percent: int) -> Column:
    """The most shingles of a set of this size that a linked set may lack."""
    return size - F.ceil(size * percent / 100)


def full_sets(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """id, size and shingles of each of the ``classes`` (id, doc_id, text_hash), from one of its documents.

    A document whose row is repeated gives its set as often; that changes nothing further on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sets = [s for _, texts in chunks(rows.column("text").to_pylist()) for s in shingle_sets(texts, SHINGLE)]
            yield batch(pa.schema([("id", pa.int64()), ("size", pa.int64()), ("shingles", pa.binary())]), rows.column("id"), [len(s) for s in sets], [s.tobytes() for s in sets])

    texts = texts_of(documents).join(classes.select("id", "doc_id", "text_hash"), ["doc_id", "text_hash"])
    return texts.select("id", "text").mapInArrow(run, "id long, size long, shingles binary")


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """id, size, shared (shingles that occur in other sets) and prefix of the sets that may have a link.

    Shingles that no other set holds come first in the order. They take up places of the prefix
    but lead nowhere, so only the places that they leave are filled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield postings(rows.column("id").to_numpy(), [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()])

    found = sets.select("id", "shingles").mapInArrow(run, POSTINGS)
    times = F.sum(1 + F.coalesce(F.array_size("others"), F.lit(0))).over(Window.partitionBy("shingle"))
    held = found.withColumn("times", times).where("times > 1").select(holders().alias("id"), F.struct("times", "shingle").alias("place"))
    ordered = held.groupBy("id").agg(F.array_sort(F.collect_set("place")).alias("places"))
    rows = sets.select("id", "size").distinct().join(ordered, "id").withColumn("shared", F.size("places").cast("long"))
    left = (may_miss(F.col("size"), percent) + 1 - (F.col("size") - F.col("shared"))).cast("int")
    return rows.withColumn("left", left).where("left > 0").select("id", "size", "shared", F.expr("transform(slice(places, 1, left), p -> p.shingle)").alias("prefix"))


def enough(percent: int, other: str) -> Column:
    """Whether two sets are near enough in size and share enough with others to be linked."""
    size, shared = F.col("size"), F.least("shared", f"shared_{other}")
    return ((100 + percent) * shared >= percent * (size + F.col(f"size_{other}"))) & (100 * F.least(size, F.col(f"size_{other}")) >= percent * F.greatest(size, F.col(f"size_{other}")))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            linked = []
            for one, other in zip(rows.column("shingles_a"), rows.column("shingles_b")):
                one, other = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(one) + len(other) - both))
            yield rows.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    return pairs.select("a", "b", "shingles_a", "shingles_b").mapInArrow(run, "a long, b long")


def rough(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits for each set: each shingle flips one, so two sets differ in at least as many shingles as bits."""
    found = np.zeros((len(sets), BITS), np.uint8)
    for row, s in zip(found, sets):
        row[:] = np.bincount((s >> np.uint64(20)) % np.uint64(BITS), minlength=BITS) & 1
    return np.packbits(found, axis=1).view(np.uint64)


def compared(waiting: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components among ``waiting`` (main, id, label).

    Under each ``main`` component, the classes outside it are compared with all others. Both sides
    are dealt into blocks; a task gets one block of each, joins what it finds linked as it goes,
    and compares no two classes that are joined already.
    """

    def run(rows: pa.Table) -> pa.Table:
        ids, labels, asks = (rows.column(c).to_numpy() for c in ("id", "label", "asks"))
        main = rows.column("main")[0].as_py()
        full = [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]
        size, bits = np.array([len(s) for s in full]), rough(full)
        labels, found = labels.copy(), []
        outside = labels != main
        for k in np.flatnonzero(asks):
            mates = np.flatnonzero(~asks & (labels != labels[k]) & (~outside | (ids > ids[k])))  # of two classes outside, one asks
            total = size[k] + size[mates]
            least = -(-percent * total // (100 + percent))  # shingles in common
            for m in mates[np.bitwise_count(bits[mates] ^ bits[k]).sum(1) <= total - 2 * least]:
                if labels[m] != labels[k]:
                    both = len(np.intersect1d(full[k], full[m], assume_unique=True))
                    if 100 * both >= percent * (size[k] + size[m] - both):
                        found.append((ids[k], ids[m]))
                        labels[labels == labels[m]] = labels[k]
        return pa.table({side: pa.array([pair[n] for pair in found], pa.int64()) for n, side in enumerate("ab")})

    def blocks(rows: str) -> Column:
        return F.ceil(F.greatest(F.sum(F.expr(f"if({rows}, size, 0)")) / BLOCK_SHINGLES, F.count_if(F.expr(rows)) / BLOCK_SETS, F.lit(1))).cast("int")

    rows = waiting.join(sets, "id")
    counts = rows.groupBy("main").agg(blocks("label != main").alias("asking"), blocks("true").alias("asked"))
    rows = rows.join(counts, "main")
    every, own = "explode(sequence(0, {} - 1))", "cast(pmod(xxhash64(id), {}) as int)"
    asking = rows.where("label != main").withColumn("asks", F.lit(True)).withColumn("i", F.expr(own.format("asking"))).withColumn("j", F.expr(every.format("asked")))
    asked = rows.withColumn("asks", F.lit(False)).withColumn("j", F.expr(own.format("asked"))).withColumn("i", F.expr(every.format("asking")))
    return asking.unionByName(asked).groupBy("main", "i", "j").applyInArrow(run, "a long, b long")


def links(able: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(id, label) of all linked classes; ``able`` as from :func:`prefixes`."""
    alone = F.when(F.col("size") > F.col("shared"), F.col("id"))  # a shingle of its own is in its prefix
    group = F.min("id").over(Window.partitionBy("size", "prefix", alone))
    grouped = stored(able.withColumn("group", group), "groups")
    members = grouped.select("id", "group", "size", "shared")
    buckets = stored(grouped.where("id = group").select("group", F.explode("prefix").alias("bucket")), "buckets")
    state = members.withColumn("label", F.col("id")).withColumn("together", F.lit(1).cast("long"))
    found = []
    for turn in range(CENTRE_TURNS + 1):
        state = stored(state, "labels")
        largest = F.max(F.struct("together", "label")).alias("main")
        sides = state.groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high"), largest)
        held = buckets.join(sides, "group")
        split = held.groupBy("bucket").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.max("main").alias("main")).where("low != high").select("bucket", F.col("main.label").alias("main"))
        if turn == CENTRE_TURNS:
            waiting = buckets.join(split, "bucket").select("main", "group").distinct().join(state.select("id", "group", "label"), "group").select("main", "id", "label")
            found.append(stored(compared(stored(waiting, "waiting"), sets, percent), "links"))
            break
        waiting = held.drop("main").join(split, "bucket")
        outside = waiting.where("low != main OR high != main") if turn else waiting
        centres = outside.groupBy("bucket").agg(F.min("group").alias("a"))
        pairs = waiting.join(centres, "bucket").select("a", "group").distinct()
        ahead = state.select(F.col("id").alias("a"), F.col("label").alias("label_a"), F.col("size").alias("size_a"), F.col("shared").alias("shared_a"))
        pairs = pairs.join(ahead, "a").join(state.select("group", F.col("id").alias("b"), "label", "size", "shared"), "group")
        near = pairs.where((F.col("label") != F.col("label_a")) & enough(percent, "a")).select("a", "b")
        found.append(stored(confirmed(near, sets, percent), "links"))
        tied = components(reduce(DataFrame.unionByName, found)).withColumnRenamed("node", "id")
        together = tied.groupBy("label").agg(F.count("*").alias("together"))
        known = members.join(tied.join(together, "label"), "id", "left")
        state = known.select(*members.columns, F.coalesce("label", "id").alias("label"), F.coalesce("together", F.lit(1).cast("long")).alias("together"))
    return components(reduce(DataFrame.unionByName, found)).withColumnRenamed("node", "id")


def joined(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest id that links lead to."""
    rows = stored(outlines(documents), "outlines")
    classes = rows.where("class is not null and doc_id is not null").groupBy("class", "n_shingles", "tested").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    classes = stored(classes.select("class", "n_shingles", "tested", "first.*").withColumn("id", F.monotonically_increasing_id()), "classes")
    repeats = F.coalesce("repeats", F.lit(0))
    passed = classes.join(tested_repeats(documents), "text_hash", "left").where(repeats >= F.col("tested") - may_miss(F.col("n_shingles"), percent))
    sets = stored(full_sets(documents, passed), "sets")
    able = stored(prefixes(sets, percent), "prefixes")
    labels = links(able, stored(sets.join(able.select("id"), "id"), "linkable-sets"), percent)
    named = classes.select("class", "id", "doc_id").join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    first = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    component = stored(named.join(first, "label").select("class", "component_id"), "components")
    found = rows.join(component, "class", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of similar texts of every document of ``documents``."""
    return joined(table(spark, folder, "documents"))
