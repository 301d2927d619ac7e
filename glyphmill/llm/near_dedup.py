"""Near-duplicate documents by SetSketch registers.

A document is its set of distinct 5-word shingles. Two documents are linked if their sets have
a Jaccard similarity of at least 0.75, and links join documents into components.

1. Each register of a sketch holds the smallest of its own hashes over the set, on an
   exponential scale and truncated to 16 bits. The larger value of two sketches' registers is
   that of the union, and similar sets agree in many registers.
2. Documents with equal sets form one class; the rest works on classes.
3. Bands of registers are hashed; classes that agree in a whole band share a bucket. At the
   threshold, 32 bands of 4 registers miss a pair with a chance below 1 in 100,000.
4. Classes that share too few shingles with any other class to have a link are set aside.
5. In each bucket one class is compared with all others: first both similarity and sizes are
   estimated jointly by likelihood from the registers, then the link is confirmed on the full
   sets. After a few such turns most of a group is one component. Classes still outside it are
   compared with all others of their buckets, in blocks. A group of copies thus costs a few
   comparisons per member, and only members without a link cost more.

Defined results: a document without words or text is linked with nothing; one without an id is
kept and has no component; rows that repeat an id are judged by their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphmill.llm.common import batch, chunks, sent, stored, table, text_key, with_key
from glyphmill.llm.components import components
from glyphmill.llm.postings import POSTINGS, holders, postings
from glyphmill.llm.words import mixed, run_hashes, window_hashes, word_hashes

SHINGLE = 5
BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
#: Each step of a register stands for a minimum smaller by this factor.
STEP = 1.02
OFFSET = 200
#: Pairs estimated below this similarity are not looked at; five deviations under 0.75.
LEAST_ESTIMATE = 0.55
#: So many times, one class of each group is compared with all others, before the rest is compared in blocks.
CENTRE_TURNS = 3
#: Most sets, and about the most shingles, on either side of a block.
BLOCK_SETS, BLOCK_SHINGLES = 256, 1 << 18

_FACTORS = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes], width: int = SHINGLE) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, ascending; fewer words than ``width`` are one shingle."""
    words, bounds = word_hashes(texts, lower=True)
    starts, hashes = window_hashes(words, bounds, width)
    cuts = np.searchsorted(starts, bounds)
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]
    sizes = np.diff(bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    for k, value in zip(short, run_hashes(words, bounds[short], bounds[short + 1])):
        sets[k] = np.array([value])
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each of the (non-empty) sets."""
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    least = np.stack([np.minimum.reduceat(values * factor, starts) for factor in _FACTORS], 1)
    exponential = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64 * (1 - 1e-15))
    return np.clip(np.floor(OFFSET - np.log(exponential) / np.log(STEP)), 0, 65535).astype("<u2")


def sketches(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_shingles, class (equal for equal sets; null if empty) and registers."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("class", pa.binary()), ("registers", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sizes, classes, found = [], [], []
            for _, texts in chunks(rows.column("text").to_pylist()):
                sets = shingle_sets(texts)
                sizes += map(len, sets)
                filled = [s for s in sets if len(s)]
                sketch = iter(registers(filled)) if filled else iter(())
                for s in sets:
                    classes.append(s.sum(dtype=np.uint64).tobytes() + mixed(s).sum(dtype=np.uint64).tobytes() if len(s) else None)
                    found.append(next(sketch).tobytes() if len(s) else None)
            yield batch(schema, rows.column("doc_id"), rows.column("text_hash"), sizes, classes, found)

    texts = documents.select(*text_key(), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, text_hash long, n_shingles long, class binary, registers binary")


def estimates(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The most likely similarity of pairs of sets, from rows of registers and the set sizes.

    A register of ``a`` exceeds that of ``b`` with a chance that follows from the similarity and the
    sizes; the likelihood of the counts of larger, smaller and equal registers is highest at the estimate.
    """
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)

    def chance(share: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(share, 0, 1) * (STEP - 1) / STEP) / np.log(STEP), 1e-9, 1)

    more, less = chance(u - (1 - u) * grid), chance(1 - u - u * grid)
    value = above * np.log(more) + below * np.log(less) + (a.shape[1] - above - below) * np.log(np.clip(1 - more - less, 1e-9, 1))
    return np.take_along_axis(grid, value.argmax(1)[:, None], 1)[:, 0]


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not rows.num_rows:
                continue
            sketch = [np.frombuffer(b"".join(rows.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("registers_a", "registers_b")]
            full = [[np.frombuffer(s, np.uint64) for s in rows.column(c).to_pylist()] for c in ("shingles_a", "shingles_b")]
            sizes = [np.fromiter(map(len, f), np.int64, len(f)) for f in full]
            linked = np.zeros(rows.num_rows, bool)
            for k in np.flatnonzero(estimates(*sketch, *sizes) >= LEAST_ESTIMATE):
                both = len(np.intersect1d(full[0][k], full[1][k], assume_unique=True))
                linked[k] = 100 * both >= percent * (sizes[0][k] + sizes[1][k] - both)
            yield rows.select(["a", "b"]).filter(pa.array(linked))

    for side in "ab":
        own = sets.select(F.col("class").alias(side), F.col("registers").alias(f"registers_{side}"), F.col("shingles").alias(f"shingles_{side}"))
        pairs = pairs.join(own, side)
    return pairs.select("a", "b", "registers_a", "registers_b", "shingles_a", "shingles_b").mapInArrow(run, "a binary, b binary")


def candidate_sets(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Full sets of ``classes`` (class, registers, doc_id, text_hash), each from one of its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [s.tobytes() for _, texts in chunks(rows.column("text").to_pylist()) for s in shingle_sets(texts)]
            yield pa.RecordBatch.from_arrays([rows.column("class"), rows.column("registers"), pa.array(found, pa.binary())], ["class", "registers", "shingles"])

    texts = documents.where("doc_id is not null").select(*text_key(), F.col("text").cast("binary").alias("text"))
    # Few texts are looked for, so the others are left out before any is shuffled.
    wanted = texts.join(sent(classes.select("doc_id", "text_hash")), ["doc_id", "text_hash"], "left_semi")
    found = wanted.join(classes, ["doc_id", "text_hash"]).select("class", "registers", "text")
    return found.mapInArrow(run, "class binary, registers binary, shingles binary").dropDuplicates(["class"])


def linkable(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The classes that may have a link (class, size, shared): enough of their shingles occur in others.

    Similar sets a and b share at least percent / (100 + percent) * (|a| + |b|) shingles, and b is
    no smaller than the smallest set that shares a bucket with a, nor than percent of a.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield postings(rows.column("name").to_numpy(), [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()])

    # Classes go by a short hash here. Should two have the same one, both seem to share more, and no link is lost.
    name = F.xxhash64("class").alias("name")
    found = sets.select(name, "shingles").mapInArrow(run, POSTINGS)
    times = F.sum(1 + F.coalesce(F.array_size("others"), F.lit(0))).over(Window.partitionBy("shingle"))
    held = found.withColumn("times", times).where("times > 1").select(holders().alias("name"))
    shared = sets.select("class", name).join(held.groupBy("name").agg(F.count("*").alias("shared")), "name").drop("name")
    sizes = sets.select("class", (F.octet_length("shingles") / 8).alias("size"))
    sized = members.join(sizes, "class")
    smallest = sized.groupBy("bucket").agg(F.min("size").alias("smallest"))
    mates = sized.join(smallest, "bucket").groupBy("class", "size").agg(F.min("smallest").alias("smallest"))
    other = F.greatest(F.col("smallest"), F.col("size") * percent / 100)
    return mates.join(shared, "class").where(F.col("shared") * (100 + percent) >= percent * (F.col("size") + other)).select("class", "size", "shared")


def compared(waiting: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links (a, b) between different components among ``waiting`` (main, class, label, size, shared).

    Under each ``main`` component, the classes outside it are compared with all others. Both sides
    are dealt into blocks of bounded size; a task gets one block of each and returns only links,
    so that no table of pairs is made. The comparisons still grow with the product of both sides.
    """

    def run(rows: pa.Table) -> pa.Table:
        main, names, labels, asks = (np.array(rows.column(c).to_pylist(), object) for c in ("main", "class", "label", "asks"))
        sketch = np.frombuffer(b"".join(rows.column("registers").to_pylist()), "<u2").reshape(-1, REGISTERS)
        full = [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]
        size, shared = (rows.column(c).to_numpy() for c in ("size", "shared"))
        asks, found = asks.astype(bool), []
        for k in np.flatnonzero(asks):
            once = (labels == main) | (names > names[k])  # of two classes outside, one asks
            enough = (100 + percent) * np.minimum(shared, shared[k]) >= percent * (size + size[k])
            mates = np.flatnonzero(~asks & (labels != labels[k]) & once & enough)
            if len(mates):
                mates = mates[estimates(sketch[[k]], sketch[mates], size[[k]], size[mates]) >= LEAST_ESTIMATE]
            if len(mates):
                values = np.concatenate([full[m] for m in mates])
                same = full[k][np.minimum(np.searchsorted(full[k], values), len(full[k]) - 1)] == values
                both = np.add.reduceat(same.astype(np.int64), np.cumsum([0, *(len(full[m]) for m in mates[:-1])]))
                found += [(names[k], names[m]) for m in mates[100 * both >= percent * (size[k] + size[mates] - both)]]
        return pa.table({side: pa.array([pair[n] for pair in found], pa.binary()) for n, side in enumerate("ab")})

    def blocks(rows: str) -> Column:
        return F.ceil(F.greatest(F.sum(F.expr(f"if({rows}, size, 0)")) / BLOCK_SHINGLES, F.count_if(F.expr(rows)) / BLOCK_SETS, F.lit(1))).cast("int")

    waiting = waiting.select("main", "class", "label", "size", "shared").distinct()
    counts = waiting.groupBy("main").agg(blocks("label != main").alias("asking"), blocks("true").alias("asked"))
    rows = waiting.join(counts, "main").join(sets.select("class", "registers", "shingles"), "class")
    every = "explode(sequence(0, {} - 1))"
    own = "cast(pmod(xxhash64(class), {}) as int)"
    asking = rows.where("label != main").withColumn("asks", F.lit(True)).withColumn("i", F.expr(own.format("asking"))).withColumn("j", F.expr(every.format("asked")))
    asked = rows.withColumn("asks", F.lit(False)).withColumn("j", F.expr(own.format("asked"))).withColumn("i", F.expr(every.format("asking")))
    return asking.unionByName(asked).groupBy("main", "i", "j").applyInArrow(run, "a binary, b binary")


def links(members: DataFrame, able: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(class, label) of all linked classes, from the buckets they share (``members``: bucket, class).

    ``able`` has each class's size and shared shingles; two sets have no more in common than
    either shares with any other, which rules out most pairs before they are made.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("mates"))
    degree = members.join(sizes, "bucket").groupBy("class").agg(F.sum("mates").alias("degree"), F.collect_list("bucket").alias("buckets"))
    members = stored(members.join(able, "class").join(degree, "class"), "members")
    state = degree.select("class", F.col("class").alias("label"), F.lit(1).cast("long").alias("together"), F.lit(False).alias("served"))
    found = None
    for turn in range(CENTRE_TURNS + 1):
        rows = stored(members.join(state, "class"), "members")
        split = rows.where("not served").groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max(F.struct("together", "label")).alias("main")).where("low != high").select("bucket", F.col("main.label").alias("main"))
        waiting = stored(rows.where("not served").join(split, "bucket"), "waiting")
        if turn and waiting.isEmpty():
            break
        if turn == CENTRE_TURNS:
            found = found.unionByName(stored(compared(waiting, sets, percent), "links"))
            break
        # One centre for a group: only classes that come first in all their buckets serve. The
        # largest component of a bucket need not.
        outside = waiting.where("label != main") if turn else waiting
        order = Window.partitionBy("bucket").orderBy(F.desc("degree"), "class")
        first = outside.withColumn("first", F.row_number().over(order) == 1).groupBy("class").agg(F.every("first").alias("first"))
        serving = stored(first.where("first").select("class"), "centres")
        ahead = rows.join(serving, "class").select("bucket", F.col("class").alias("a"), F.col("label").alias("label_a"), F.col("size").alias("size_a"), F.col("shared").alias("shared_a"), F.col("buckets").alias("buckets_a"))
        mates = rows.select("bucket", F.col("class").alias("b"), "label", "size", "shared", "buckets")
        enough = (100 + percent) * F.least("shared", "shared_a") >= percent * (F.col("size") + F.col("size_a"))
        once = F.col("bucket") == F.array_min(F.array_intersect("buckets", "buckets_a"))  # of the buckets that a pair shares, one makes it
        pairs = ahead.join(mates, "bucket").where((F.col("label") != F.col("label_a")) & enough & once).select("a", "b").distinct()
        new = stored(confirmed(pairs, sets, percent), "links")
        found = new if found is None else found.unionByName(new)
        tied = components(found).withColumnRenamed("node", "class")
        together = tied.groupBy("label").agg(F.count("*").alias("together"))
        known = state.select("class", "served").join(tied.join(together, "label"), "class", "left").join(serving.withColumn("now", F.lit(True)), "class", "left")
        state = stored(known.select(
            "class", F.coalesce("label", "class").alias("label"), F.coalesce("together", F.lit(1).cast("long")).alias("together"), (F.col("served") | F.coalesce("now", F.lit(False))).alias("served"),
        ), "classes")
    return components(found).withColumnRenamed("node", "class")


def groups(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Per document: doc_id, text_hash, n_shingles, component_id (smallest linked id) and kept."""
    rows = stored(sketches(documents), "sketches")
    classes = stored(rows.where("class is not null and doc_id is not null").groupBy("class").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("registers").alias("registers")).select("class", "first.*", "registers"), "classes")
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substr("registers", k * (2 * ROWS) + 1, F.lit(2 * ROWS))))
    members = classes.select("class", F.explode(bands).alias("bucket"))
    shared = stored(members.groupBy("bucket").agg(F.count("*").alias("times")).where("times > 1").select("bucket"), "buckets")
    members = stored(members.join(shared, "bucket"), "members")
    wanted = stored(classes.join(members.select("class").distinct(), "class"), "wanted")
    sets = stored(candidate_sets(documents, wanted), "sets")
    for _ in range(2):  # what has no link can't be another's partner either
        able = stored(linkable(members, sets, percent), "linkable")
        members, sets = stored(members.join(able.select("class"), "class"), "members"), sets.join(able.select("class"), "class")
    labels = links(members, able, stored(sets, "sets"), percent)
    named = classes.select("class", "doc_id").join(labels, "class", "left").withColumn("label", F.coalesce("label", "class"))
    first = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    component = stored(named.join(first, "label").select("class", "component_id"), "components")
    found = rows.drop("registers").join(component, "class", "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return found.select("doc_id", "text_hash", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def without_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each component: that with the smallest id.

    Of rows with the same text, one at most stays, also if they repeat an id or have none. Rows
    without words all stay.
    """
    found = stored(groups(documents).where("n_shingles > 0"), "groups")
    with_id = F.col("doc_id").isNotNull()
    texts = found.groupBy("text_hash").agg(F.count("*").alias("times"), F.min("doc_id").alias("least"), (F.max(F.col("kept") & with_id) | ~F.max(with_id)).alias("stays"))
    changed = stored(texts.where("times > 1 OR NOT stays").select(F.col("text_hash").alias("own_hash"), "least", "stays"), "changed-texts")
    rows = with_key(documents)
    single = rows.join(sent(changed), F.col("text_hash") == F.col("own_hash"), "left_anti").select("row.*")
    first = (F.col("text_hash") == F.col("own_hash")) & F.col("doc_id").eqNullSafe(F.col("least"))
    return single.unionByName(rows.join(sent(changed.where("stays")), first).dropDuplicates(["text_hash"]).select("row.*"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicates of every text of ``documents``."""
    return groups(table(spark, folder, "documents")).drop("text_hash")
