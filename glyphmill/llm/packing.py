"""Best-fit packing of documents into training sequences by a grouping genetic algorithm.

Documents longer than a sequence are cut into pieces; the pieces are dealt into blocks of
bounded size. For each block several islands evolve populations of packings, each in a task
of its own. A crossover injects well-filled sequences of one packing into another, drops the
sequences that now hold a piece twice, and puts the displaced pieces back by best fit. Between
epochs each island's best packing migrates to the next island. Well-filled sequences of the best
packing are final; pieces of the others are dealt into fewer blocks and evolve again.

Defined results: a null or empty text is one piece that holds only the end id; repeated rows
are packed once each; an empty table gives no rows.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphmill.llm.common import batch, stored, table
from glyphmill.llm.tokens import encoder, tokenizer_json

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(documents: DataFrame, definition: str, end_id: int, most: int) -> DataFrame:
    """Every document's ids, cut after each ``most`` of them: place, length and CRC-32."""
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = []
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder(shared.value).batches(rows.column("text").to_pylist())):
                data, size = np.append(ids, end_id).astype("<u4").tobytes(), len(ids) + 1
                found += [(doc_id, k, s, min(most, size - s), zlib.crc32(data[4 * s : 4 * (s + most)])) for k, s in enumerate(range(0, size, most))]
            yield batch(schema, *(list(zip(*found)) if found else [[]] * 5))

    return documents.select("doc_id", "text").mapInArrow(run, PIECE)


class Packing:
    """Sequences of pieces, each with its free room; places pieces by best fit."""

    def __init__(self, lengths: list[int], most: int) -> None:
        self.lengths, self.most = lengths, most
        self.groups: list[list[int]] = []
        self.rooms: dict[int, list[int]] = {}
        self.open = 0  # bit r: some sequence has room r

    def add(self, group: list[int]) -> None:
        self.groups.append(group)
        self._offer(len(self.groups) - 1, self.most - sum(self.lengths[i] for i in group))

    def _offer(self, number: int, room: int) -> None:
        if room:
            self.rooms.setdefault(room, []).append(number)
            self.open |= 1 << room

    def place(self, items: list[int]) -> None:
        for i in items:
            size = self.lengths[i]
            fitting = self.open >> size
            if not fitting:
                self.add([i])
                continue
            room = size + (fitting & -fitting).bit_length() - 1
            number = self.rooms[room].pop()
            if not self.rooms[room]:
                self.open ^= 1 << room
            self.groups[number].append(i)
            self._offer(number, room - size)

    def fitness(self) -> tuple[int, int]:
        """Fewer sequences first, then fuller ones."""
        return -len(self.groups), sum(sum(self.lengths[i] for i in g) ** 2 for g in self.groups)


def crossed(mother: Packing, father: Packing, chance: random.Random) -> Packing:
    """``mother`` with well-filled sequences of ``father`` injected whole."""
    lengths, most = mother.lengths, mother.most
    filled = [g for g in father.groups if sum(lengths[i] for i in g) >= 0.999 * most]
    injected = [g for g in filled or father.groups if chance.random() < 0.3]
    taken = {i for g in injected for i in g}
    child, displaced = Packing(lengths, most), []
    for group in injected:
        child.add(list(group))
    for group in mother.groups:
        if taken.isdisjoint(group) and sum(lengths[i] for i in group) >= 0.98 * most:
            child.add(list(group))
        else:
            displaced += [i for i in group if i not in taken]
    child.place(sorted(displaced, key=lambda i: -lengths[i]))
    return child


def evolved(lengths: list[int], most: int, seed: int, known: list[list[int]], population: int, generations: int) -> Packing:
    """The best packing after some generations. ``known``: sequence numbers per piece of earlier packings."""
    chance, packings = random.Random(seed), []
    for numbers in known:
        groups: dict[int, list[int]] = {}
        for i, number in enumerate(numbers):
            groups.setdefault(number, []).append(i)
        packings.append(Packing(lengths, most))
        for group in groups.values():
            packings[-1].add(group)
    while len(packings) < population:
        blur = 0.0 if not packings and seed % 2 == 0 else 0.2
        packings.append(Packing(lengths, most))
        packings[-1].place(sorted(range(len(lengths)), key=lambda i: -lengths[i] * (1 + blur * chance.random())))
    packings.sort(key=Packing.fitness, reverse=True)
    least = -(-sum(lengths) // most)
    for _ in range(generations):
        if len(packings[0].groups) <= least:
            break
        mother, father = chance.sample(packings, 2)
        packings[-1] = crossed(mother, father, chance)
        packings.sort(key=Packing.fitness, reverse=True)
    return packings[0]


def evolve(islands: DataFrame, most: int, population: int, generations: int) -> DataFrame:
    """One epoch: each island's row gets its best packing, as a sequence number per piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            best, fewest, fullest = [], [], []
            for row in rows.select(["block", "island", "lengths", "known"]).to_pylist():
                found = evolved(row["lengths"], most, row["block"] * 64 + row["island"], [k for k in row["known"] or [] if k], population, generations)
                numbers = np.zeros(len(row["lengths"]), np.int32)
                for number, group in enumerate(found.groups):
                    numbers[group] = number
                best.append(numbers)
                fewest.append(found.fitness()[0])
                fullest.append(found.fitness()[1])
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("block", "island", "lengths")), pa.array(best, pa.list_(pa.int32())), pa.array(fewest, pa.int64()), pa.array(fullest, pa.int64())], ["block", "island", "lengths", "best", "fewest", "fullest"])

    return islands.mapInArrow(run, "block long, island int, lengths array<long>, best array<int>, fewest long, fullest long")


def pack(parts: DataFrame, most: int, block: int = 2000, islands: int = 3, epochs: int = 2, population: int = 4, generations: int = 10) -> DataFrame:
    """Deal pieces (``PIECE`` columns) into sequences of at most ``most`` ids.

    Adds sequence_id and offset, the piece's place in its sequence.
    """
    left, done, level = stored(parts, "pieces"), [], 0
    while True:
        count = left.count()
        blocks = max(1, -(-count // block))
        numbered = left.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(level)), F.lit(blocks)))
        members = stored(numbered.groupBy("block").agg(F.collect_list(F.struct("doc_id", "piece", "start", "length", "ids_crc32")).alias("members")), "blocks")
        state = members.select("block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), F.col("members.length").alias("lengths"), F.expr("cast(array() as array<array<int>>)").alias("known"))
        ring = Window.partitionBy("block").orderBy("island")
        for epoch in range(epochs):
            if epoch:
                newcomer = F.coalesce(F.lead("best").over(ring), F.first("best").over(ring))
                state = state.select("block", "island", "lengths", F.array("best", newcomer).alias("known"))
            state = evolve(state.repartition("block", "island"), most, population, generations)
        best = state.groupBy("block").agg(F.max_by("best", F.struct("fewest", "fullest", -F.col("island"))).alias("best"))
        placed = members.join(best, "block").select("block", F.explode(F.arrays_zip("members", "best")).alias("row")).select("row.members.*", (F.lit(level) * (1 << 56) + F.col("block") * (1 << 24) + F.col("row.best")).alias("sequence_id"))
        in_order = Window.partitionBy("sequence_id").orderBy("doc_id", "piece", "start", "ids_crc32")
        placed = placed.withColumn("end", F.sum("length").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        placed = placed.withColumn("filled", F.sum("length").over(Window.partitionBy("sequence_id")))
        placed = stored(placed.withColumn("offset", F.col("end") - F.col("length")).drop("end"), "packed")
        final = placed.where(F.col("filled") >= 0.998 * most)
        if blocks == 1 or 2 * final.count() < count:
            done.append(placed)
            break
        done.append(final)
        left, level = placed.where(F.col("filled") < 0.998 * most).drop("sequence_id", "offset", "filled"), level + 1
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionByName(part)
    return whole.drop("filled")


def pack_documents(documents: DataFrame, definition: str, end_id: int = 1, most: int = 4096) -> DataFrame:
    return pack(pieces(documents, definition, end_id, most), most)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 4096 ids."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_json("word_bpe_49k.json"))
