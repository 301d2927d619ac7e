"""Hard negatives: the closest vectors of other labels that score well below a true match.

The search uses an inverted multi-index. Each vector is cut into two halves, each half belongs
to the nearest centre of its codebook, and the two centres name the vector's cell.

1. Both codebooks are fitted on a bounded sample of vectors; every vector is indexed.
2. No vector of a cell scores above the sum of two half scores: that of the centre plus the
   length of the anchor's half times the centre's radius (the distance of its farthest vector).
3. For each anchor a heap walks the two sorted lists of half scores and yields cells by falling
   sum. A first walk gathers a share of all vectors. The scores found there are thresholds; the
   second walk goes on to each cell whose bound reaches the anchor's threshold, and stops. What
   lies behind can't change the result, so it is exact.
4. Anchors are taken in blocks of bounded size. A block is sent to all tasks, and each task
   scores its own part of the index with matrix products, so no cell is ever gathered in one task.

Scores are inner products of whole numbers: each component x counts as floor(256 * x).

Defined results: rows without a label or vector, or with a null or non-finite component, take no
part; a ``vec_id`` that occurs more than once counts once, with its smallest label and vector;
where vectors differ in length, missing components count as 0.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphmill.llm.common import batch, stored, table

SCALE = 256
#: Centres in each of the two codebooks; a cell for each pair of them.
CENTRES = 16
#: Most vectors that the codebooks are fitted on: those with the smallest hash of the id.
SAMPLE = 4096
#: Most anchors searched for at once.
MOST_ANCHORS = 1 << 14
#: The first walk ends when it has this share of all vectors.
FIRST_SHARE = 0.1
POSITIVES, NEGATIVES = 5, 3
NONE = np.iinfo(np.int64).min


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of two sets of whole-number vectors."""
    most = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    if most < 2**24:
        return (a.astype(np.float32) @ b.T.astype(np.float32)).astype(np.int64)
    if most < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return (a.astype(object) @ b.T.astype(object)).astype(np.int64)


def whole_vectors(rows: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    """The rows of a batch that take part, and their vectors as whole numbers."""
    keep, found = [], []
    for k, (label, vector) in enumerate(zip(rows.column("label"), rows.column("embedding"))):
        values = None if vector.values is None else vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
        if label.is_valid and values is not None and not vector.values.null_count and np.isfinite(values).all():
            keep.append(k)
            found.append(np.floor(SCALE * values).astype("<i8"))
    return np.array(keep, np.int64), found


def usable(embeddings: DataFrame) -> DataFrame:
    """vec_id, label and vector (its whole numbers as bytes) of the rows that take part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            keep, vectors = whole_vectors(rows)
            kept = rows.take(pa.array(keep))
            yield pa.RecordBatch.from_arrays([kept.column("vec_id"), kept.column("label"), pa.array([v.tobytes() for v in vectors], pa.binary())], ["vec_id", "label", "vector"])

    columns = embeddings.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    rows = columns.mapInArrow(run, "vec_id long, label long, vector binary")
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def matrix(vectors: list[bytes], width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    found = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(found, vectors):
        row[: len(vector) // 8] = np.frombuffer(vector, "<i8")
    return found


def centres(points: np.ndarray, turns: int = 12) -> np.ndarray:
    """At most ``CENTRES`` means of groups of near points (k-means from spread-out first points)."""
    found = points[:1]
    while len(found) < min(CENTRES, len(points)):
        far = ((points[:, None] - found) ** 2).sum(2).min(1).argmax()
        found = np.vstack([found, points[far]])
    for _ in range(turns):
        own = nearest(points, found)
        found = np.array([points[own == k].mean(0) if (own == k).any() else centre for k, centre in enumerate(found)])
    return found


def nearest(points: np.ndarray, found: np.ndarray) -> np.ndarray:
    return ((found**2).sum(1) - 2 * points @ found.T).argmin(1)


@dataclass(frozen=True)
class Index:
    """The codebooks, the radius of each centre, and how many vectors each cell holds."""

    width: int
    books: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.width // 2].astype(float), vectors[:, self.width // 2 :].astype(float)

    def bounds(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, the highest score that each vector can have with the members of each centre."""
        return [half @ book.T + np.sqrt((half**2).sum(1))[:, None] * radius for half, book, radius in zip(self.halves(vectors), self.books, self.radii)]


def cells_by_bound(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[float, int]]:
    """(bound, cell) of all cells by falling sum of their half bounds, from a heap over both sorted lists."""
    first, second = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
    heap, seen = [(-(left[first[0]] + right[second[0]]), 0, 0)], {(0, 0)}
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(first[i]) * len(right) + int(second[j])
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(first) and b < len(second) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (-(left[first[a]] + right[second[b]]), a, b))


def visited(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, least: float | None) -> np.ndarray:
    """Which cells the walk visits: until it has its share of all vectors, or the bound falls below ``least``."""
    asked, rows = np.zeros(len(sizes), bool), 0
    for bound, cell in cells_by_bound(left, right):
        if (rows >= FIRST_SHARE * sizes.sum()) if least is None else (bound < least - 1e-6 * abs(least) - 1e-3):
            break
        asked[cell] = sizes[cell] > 0
        rows += sizes[cell]
    return asked


def indexed(vectors: DataFrame) -> tuple[DataFrame, Index] | None:
    """``vectors`` with their cell, stored in the order of cells, and the index; None without rows."""
    sample = [bytes(row.vector) for row in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()]
    if not sample:
        return None
    width = vectors.agg(F.max(F.octet_length("vector"))).first()[0] // 8
    width += width % 2
    draft = Index(width, (), (), np.zeros(0))
    books = tuple(centres(half) for half in draft.halves(matrix(sample, width)))
    schema = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("vector", pa.binary()), ("half0", pa.int32()), ("half1", pa.int32()), ("far0", pa.float64()), ("far1", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            halves = draft.halves(matrix(rows.column("vector").to_pylist(), width))
            own = [nearest(half, book) for half, book in zip(halves, books)]
            far = [np.sqrt(((half - book[k]) ** 2).sum(1)) for half, book, k in zip(halves, books, own)]
            yield batch(schema, rows.column("vec_id"), rows.column("label"), rows.column("vector"), *own, *far)

    rows = vectors.mapInArrow(run, "vec_id long, label long, vector binary, half0 int, half1 int, far0 double, far1 double")
    rows = stored(rows.withColumn("cell", F.col("half0") * len(books[1]) + F.col("half1")).sortWithinPartitions("cell", "vec_id"), "indexed-vectors")
    radii, sizes = [np.zeros(len(book)) for book in books], np.zeros(len(books[0]) * len(books[1]), np.int64)
    for cell in rows.groupBy("cell", "half0", "half1").agg(F.count("*").alias("rows"), F.max("far0").alias("far0"), F.max("far1").alias("far1")).collect():
        sizes[cell.cell] = cell.rows
        for radius, half, far in zip(radii, (cell.half0, cell.half1), (cell.far0, cell.far1)):
            radius[half] = max(radius[half], far)
    return rows.select("vec_id", "label", "vector", "cell"), Index(width, books, tuple(radii), sizes)


@dataclass(frozen=True)
class Search:
    """A block of anchors, one row for each window of scores that an anchor asks for.

    ``same`` tells whether an answer has the anchor's own label; its score is from ``low`` to ``high``.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    same: bool
    low: np.ndarray
    high: np.ndarray
    most: int


def walks(spark: SparkSession, index: Index, search: Search, least: np.ndarray | None) -> np.ndarray:
    """The cells that each ask visits (asks x cells); ``least`` as in :func:`visited`."""
    shared = spark.sparkContext.broadcast((index, search))
    schema = pa.schema([("ask", pa.int64()), ("cells", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, search = shared.value
        for rows in batches:
            asks = rows.column("ask").to_numpy()
            halves = index.bounds(search.vectors[asks])
            found = [visited(left, right, index.sizes, low) for left, right, low in zip(*halves, rows.column("least").to_pylist())]
            yield batch(schema, asks, [np.packbits(cells).tobytes() for cells in found])

    asks = np.arange(len(search.ids))
    frame = spark.createDataFrame(pa.table({"ask": asks, "least": pa.array([None] * len(asks) if least is None else least, pa.float64())}))
    found = frame.repartition(spark.sparkContext.defaultParallelism, "ask").mapInArrow(run, "ask long, cells binary").toArrow().sort_by("ask")
    packed = np.frombuffer(b"".join(found["cells"].to_pylist()), np.uint8).reshape(len(asks), -1)
    return np.unpackbits(packed, axis=1, count=len(index.sizes)).astype(bool)


def scored(rows: DataFrame, index: Index, search: Search, cells: np.ndarray) -> DataFrame:
    """ask, vec_id and score of the best answers of each task among the ``cells`` of each ask."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast((search, np.packbits(cells, axis=1), index.width))
    schema = pa.schema([("ask", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, packed, width = shared.value
        scores, ids = np.full((len(search.ids), search.most), NONE), np.zeros((len(search.ids), search.most), np.int64)
        for part in batches:
            cell, names, labels = (part.column(c).to_numpy() for c in ("cell", "vec_id", "label"))
            vectors = part.column("vector")
            edges = np.flatnonzero(np.diff(cell, prepend=-1, append=-1))
            for a, b in zip(edges, edges[1:]):
                asks = np.flatnonzero(packed[:, cell[a] // 8] & (128 >> cell[a] % 8))
                members = matrix(vectors.slice(a, b - a).to_pylist(), width)
                for some in np.array_split(asks, len(asks) * (b - a) // (1 << 22) + 1):
                    better(search, some, names[a:b], labels[a:b], products(search.vectors[some], members), scores, ids)
        asks, places = np.nonzero(scores > NONE)
        yield batch(schema, asks, ids[asks, places], scores[asks, places])

    return rows.mapInArrow(run, "ask long, vec_id long, score long")


def better(search: Search, asks: np.ndarray, names: np.ndarray, labels: np.ndarray, found: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    """Put what fits the asks' windows and beats their worst answers so far in its place."""
    least = np.maximum(search.low[asks], scores[asks].min(1))
    fits = (found >= least[:, None]) & (found <= search.high[asks][:, None])
    fits &= ((labels == search.labels[asks][:, None]) == search.same) & (names != search.ids[asks][:, None])
    for k in np.flatnonzero(fits.any(1)):
        at = np.flatnonzero(fits[k])
        every, own = np.concatenate([scores[asks[k]], found[k, at]]), np.concatenate([ids[asks[k]], names[at]])
        first = np.lexsort((own, ~every))[: search.most]  # ~ reverses the order without overflow
        scores[asks[k]], ids[asks[k]] = every[first], own[first]


def answers(rows: DataFrame, index: Index, search: Search) -> DataFrame:
    """ask, rank, vec_id and score of the ``most`` best answers to each ask of ``search``."""
    spark = rows.sparkSession
    best = Window.partitionBy("ask").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= search.most)

    first = walks(spark, index, search, None)
    near = stored(ranked(scored(rows, index, search, first)), "near-answers")
    least = search.low.astype(float)
    for row in near.where(F.col("rank") == search.most).select("ask", "score").collect():
        least[row.ask] = max(least[row.ask], row.score)
    further = walks(spark, index, search, least) & ~first
    return stored(ranked(near.drop("rank").unionByName(scored(rows, index, search, further))), "answers")


def hard_negatives(embeddings: DataFrame, every: int = 50, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor (``vec_id`` divisible by ``every``) and positive, its best negatives.

    Positives are the anchor's five best vectors of its own label. A negative has another label and
    ``low`` to ``high`` percent of the positive's score; the three best are returned.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark = embeddings.sparkSession
    built = indexed(stored(usable(embeddings), "vectors"))
    results = [spark.createDataFrame([], schema)]
    if built is None:
        return results[0]
    rows, index = built
    anchors = rows.where(F.col("vec_id") % every == 0)
    blocks = anchors.count() // MOST_ANCHORS * 2 + 1
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "label", "vector").toArrow()
        if not own.num_rows:
            continue
        ids, labels, vectors = own["vec_id"].to_numpy(), own["label"].to_numpy(), matrix(own["vector"].to_pylist(), index.width)
        anywhere = np.full(len(ids), NONE + 1), np.full(len(ids), np.iinfo(np.int64).max)
        positives = answers(rows, index, Search(ids, labels, vectors, True, *anywhere, POSITIVES)).toArrow()
        at, score = positives["ask"].to_numpy(), positives["score"].to_numpy()
        asked = score >= 0  # no score lies between 50 and 95 percent of a negative one
        if not asked.any():
            continue
        at, score, names = at[asked], score[asked], positives["vec_id"].to_numpy()[asked]
        windows = Search(ids[at], labels[at], vectors[at], False, -(-low * score // 100), high * score // 100, NEGATIVES)
        asks = spark.createDataFrame(pa.table({"ask": np.arange(len(at)), "anchor_id": ids[at], "positive_id": names, "positive_score": score}))
        found = answers(rows, index, windows).join(asks, "ask")
        results.append(found.select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return reduce(DataFrame.unionByName, results)


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives from ``embeddings``, where each seventh vector counts under the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table(spark, folder, "embeddings").withColumn("label", label))
