"""Steps that the text operators share: tables on shared storage and batches of texts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.session import scratch_path

#: So many keys are sent to all tasks at most; a few dozen bytes each.
MOST_SENT = 2_000_000
#: Texts are worked on in groups of about this many bytes, which bounds the arrays in use.
CHUNK_BYTES = 1 << 18


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the shared checkpoint folder and read back.

    A lost executor then costs a re-read, not a recomputation. Each call writes to a
    folder of its own below the application's checkpoint folder, which may be removed
    once the application has ended.
    """
    path = scratch_path(frame.sparkSession, f"{name}-{uuid.uuid4().hex}")
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def text_key() -> tuple:
    """Columns that tell rows apart where a ``doc_id`` is null or repeated.

    Rows equal in both columns hold the same text under the same id and get the same result.
    """
    return F.col("doc_id"), F.xxhash64("text").alias("text_hash")


def with_key(documents: DataFrame) -> DataFrame:
    """Each row of ``documents`` as one column ``row``, next to its key; so no column name can clash."""
    return documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), *text_key())


def sent(keys: DataFrame) -> DataFrame:
    """``keys`` (a stored table of ids and hashes) for a join with texts, which then stay where they are.

    Keys beyond ``MOST_SENT`` are joined as usual: both sides are shuffled.
    """
    return F.broadcast(keys) if keys.count() <= MOST_SENT else keys


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` texts with their ``label``: those of the labels with the smallest hash of the id.

    The labels are picked first, so the side that is broadcast has at most ``most`` rows and
    the texts are not shuffled.
    """
    order = F.xxhash64("doc_id")
    picked = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias(label)).orderBy(order, "doc_id", label).limit(most)
    texts = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
    return texts.orderBy(order, "text", label).limit(most).select(label, "text")


def chunks(texts: list[bytes | None], most: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts) of consecutive groups of about ``most`` bytes; a longer text is alone."""
    first, size, group = 0, 0, []
    for row, text in enumerate(texts):
        text = text or b""
        if group and size + len(text) > most:
            yield first, group
            first, size, group = row, 0, []
        group.append(text)
        size += len(text)
    if group:
        yield first, group


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) if not isinstance(c, pa.Array) else c for c, f in zip(columns, schema)], schema=schema)
