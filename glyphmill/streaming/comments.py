"""Viewers' comments of live shows, collected as they come in, with the page owner's consent.

A comment is stored only if its page is connected and the owner agrees. That test comes first, so
nothing of other pages reaches the stream's state or its output.

Comments may arrive late or again. The stream remembers the id of every comment it has shown,
without a time limit, so no comment is shown twice, however late its copy comes. The ids live in
a RocksDB state store on the executors' disks and under the checkpoint, not in memory. The Parquet
sink publishes each batch as a whole: a stopped stream goes on where it stopped, and readers see a
batch either completely or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

COMMENT_SCHEMA = "comment_id bigint, page_id bigint, user_id bigint, user_name string, commented_at timestamp, message string"
SHOWN_COLUMNS = ["page_id", "comment_id", "user_id", "user_name", "commented_at", "message"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landed_comments(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Comment rows as Parquet files land."""
    return spark.readStream.schema(COMMENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def consented(comments: DataFrame, pages: DataFrame) -> DataFrame:
    """The comments on connected pages whose owner agrees to collecting the page's data."""
    agreed = pages.where("consent").select("page_id").distinct()
    return comments.join(agreed, "page_id", "left_semi").select(*SHOWN_COLUMNS)


def start_comment_ingest(
    comments: DataFrame, pages: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Store each new comment once below ``out_dir``, batch by batch while the stream runs.

    ``pages`` is read as it stands when the stream starts. Start it again with the same folders
    to go on after a stop.
    """
    spark = comments.sparkSession
    new = consented(comments, pages).dropDuplicates(["comment_id"])
    writer = new.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # read once, as the query starts
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def shown_comments(spark: SparkSession, out_dir: str) -> DataFrame:
    """All comments shown so far."""
    return spark.read.schema(COMMENT_SCHEMA).parquet(out_dir).select(*SHOWN_COLUMNS)
