"""Token ids on disk, each document compressed on its own with a shared dictionary.

File format: Parquet, one row per shard of consecutive documents in ascending ``doc_id``
order. ``frames`` holds one zstandard frame per document, end to end; ``offsets`` says where each
begins, so one document is read without the others. ``dictionary`` is the SHA-256 of the
zstandard dictionary, trained on serialized id arrays, that the frames need. Ids are little-endian,
2 bytes wide where the vocabulary allows and else 4.

Defined results: a null or empty text holds only the end id; rows without a ``doc_id`` come
first; repeated ids stay in text order, each with its own entry; an empty table gives no shards.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from glyphmill.llm.common import batch, stored, table
from glyphmill.llm.tokens import encoder, tokenizer_json

#: Compressed bytes after which a shard ends.
SHARD_BYTES = 1 << 18
#: The smallest dictionary, in bytes, that zstandard trains.
LEAST_DICTIONARY = 256
SHARD = "part int, shard int, before long, dictionary string, doc_ids array<long>, offsets array<long>, tokens array<long>, frames binary"


@dataclass(frozen=True)
class Format:
    definition: str  # of the tokenizer
    end_id: int
    dictionary: bytes  # may be empty

    @property
    def kind(self) -> str:
        return "<u2" if Tokenizer.from_str(self.definition).get_vocab_size() <= 1 << 16 else "<u4"

    @property
    def digest(self) -> str:
        return hashlib.sha256(self.dictionary).hexdigest()

    def zstandard(self) -> dict:
        return {"dict_data": zstandard.ZstdCompressionDict(self.dictionary)} if self.dictionary else {}


def trained(documents: DataFrame, definition: str, end_id: int, most_texts: int = 1500, size: int = 1 << 16) -> Format:
    """A format whose dictionary comes from at most ``most_texts`` different texts, those with the smallest hash.

    The hashes are picked first, so only texts of the sample leave their tasks. The dictionary has up to ``size``
    bytes, and a twentieth of the sample where that is less.
    """
    plain = Format(definition, end_id, b"")
    kind = plain.kind

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield pa.RecordBatch.from_pydict({"ids": [ids.astype(kind).tobytes() for ids in encoder(definition).batches(rows.column("text").to_pylist())]})

    texts = documents.where("text != ''").select(F.xxhash64("text").alias("hash"), "text")
    last = texts.select("hash").distinct().orderBy("hash").limit(most_texts).agg(F.max("hash")).first()[0]
    picked = texts.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).select("text")
    samples = sorted(r for r in picked.mapInArrow(run, "ids binary").toArrow()["ids"].to_pylist() if r)
    size = max(LEAST_DICTIONARY, min(size, sum(map(len, samples)) // 20))
    try:
        return Format(definition, end_id, zstandard.train_dictionary(size, samples).as_bytes())
    except zstandard.ZstdError:  # too few samples to learn from
        return plain


def encoded(documents: DataFrame, form: Format) -> DataFrame:
    """The shards of all ``documents`` (doc_id, text)."""
    shared = documents.sparkSession.sparkContext.broadcast(form)
    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("before", pa.int64()), ("dictionary", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64())), ("frames", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        form = shared.value
        kind, digest = form.kind, form.digest
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=True, **form.zstandard())
        part, shard, before, after = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids, offsets, tokens, frames, size = [], [], [], [], 0

        def full() -> pa.RecordBatch:
            return batch(schema, [part], [shard], [before], [digest], [doc_ids], [offsets], [tokens], [b"".join(frames)])

        for rows in batches:
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder(form.definition).batches(rows.column("text").to_pylist())):
                frames.append(compressor.compress(np.append(ids, form.end_id).astype(kind).tobytes()))
                doc_ids.append(doc_id)
                offsets.append(size)
                tokens.append(len(ids) + 1)
                size += len(frames[-1])
                after += len(ids) + 1
                if size >= SHARD_BYTES:
                    yield full()
                    shard, before = shard + 1, after
                    doc_ids, offsets, tokens, frames, size = [], [], [], [], 0
        if doc_ids:
            yield full()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(run, SHARD)


def placed(shards: DataFrame) -> DataFrame:
    """Shards with ``start``: the ids of all shards before them. One row per task is summed in order."""
    totals = shards.groupBy("part").agg(F.sum(F.aggregate("tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total"))
    earlier = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return shards.join(totals.select("part", F.coalesce(earlier, F.lit(0)).alias("parts_before")), "part").withColumn("start", F.col("parts_before") + F.col("before"))


def document(shard: dict, place: int, form: Format) -> np.ndarray:
    """The ids of one document of a shard, reading only its own frame."""
    if shard["dictionary"] != form.digest:
        raise ValueError("the shard was written with another dictionary")
    end = [*shard["offsets"], len(shard["frames"])][place + 1]
    frame = memoryview(shard["frames"])[shard["offsets"][place] : end]
    return np.frombuffer(zstandard.ZstdDecompressor(**form.zstandard()).decompress(frame), form.kind)


def decoded(shards: DataFrame, form: Format) -> DataFrame:
    """Per document of ``placed`` shards: start, number and CRC-32 (as 4-byte ids) of its ids."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])
    shared = shards.sparkSession.sparkContext.broadcast(form)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        form = shared.value
        kind, digest, reader = form.kind, form.digest, zstandard.ZstdDecompressor(**form.zstandard())
        for rows in batches:
            for k in range(rows.num_rows):
                shard = {name: rows.column(name)[k].as_py() for name in ("dictionary", "start", "doc_ids", "offsets", "frames")}
                if shard["dictionary"] != digest:
                    raise ValueError("the shard was written with another dictionary")
                found, start, frames = [], shard["start"], memoryview(shard["frames"])
                for doc_id, a, b in zip(shard["doc_ids"], shard["offsets"], [*shard["offsets"][1:], len(frames)]):
                    ids = np.frombuffer(reader.decompress(frames[a:b]), kind)
                    found.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield batch(schema, *zip(*found))

    return shards.select("dictionary", "start", "doc_ids", "offsets", "frames").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all ``documents`` to token files and describe what reads back."""
    documents = table(spark, folder, "documents")
    form = trained(documents, tokenizer_json("byte_bpe_50k.json"), end_id=0)
    return decoded(placed(stored(encoded(documents, form), "token-files")), form)
