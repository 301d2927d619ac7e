"""Jobs over the comments of live shows: orders read from them, and deletion of a page's data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.operators import deletion, orders, shows
from glyphmill.session import fresh_path
from glyphmill.sources import tables, versions
from glyphmill.streaming.comments import consented

#: The stored tables that hold data of a page or its viewers.
STORED_TABLES = ("connected_pages", "live_comments", "order_reviews")


def comment_order_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """The items that viewers order in their comments, read by a model that learned from reviews."""
    return orders.read_orders(tables.read_table(spark, folder, "live_comments"), tables.read_table(spark, folder, "order_reviews"))


def build_order_sheets(spark: SparkSession, folder: str, pause: timedelta = shows.PAUSE) -> DataFrame:
    """Per show and viewer, the items ordered, on pages whose owner agrees to collecting comments.

    The reader learns from all reviews; only comments with consent are read and listed.
    """
    comments, reviews = (tables.read_table(spark, folder, name) for name in ("live_comments", "order_reviews"))
    own = consented(comments, tables.read_table(spark, folder, "connected_pages")).dropDuplicates(["comment_id"])
    return shows.order_sheets(own, orders.read_orders(own, reviews, learn_from=comments), pause)


def stored_tables(spark: SparkSession, folder: str, store: str) -> dict[str, DataFrame]:
    """The tables as of the latest change in ``store``, or as given in ``folder`` before the first one."""
    version = versions.latest_version(spark, store)
    source = folder if version is None else versions.version_path(store, version)
    return {name: tables.read_table(spark, source, name) for name in STORED_TABLES}


def delete_page_data(spark: SparkSession, requests: DataFrame, folder: str, store: str) -> DataFrame:
    """Carry out deletion requests on the stored tables; returns the answer to each request.

    Each request is judged against the tables as they stood before the run. The next version of
    the store gets the three tables without what granted requests cover, the answers to all
    requests so far, and a confirmation for each one granted. It is published when all of that is
    written. A run that was stopped before changes nothing, and requests that were answered are not
    judged again, so running the same requests again ends with the same tables and answers.
    Earlier versions hold the deleted rows until they are removed (``versions.earlier_versions``).

    Columns: request_id, granted, due_on, comments (how many the request covers).
    """
    version = versions.latest_version(spark, store)
    now = stored_tables(spark, folder, store)
    answered = None if version is None else spark.read.parquet(f"{versions.version_path(store, version)}/answers")
    if answered is not None:
        requests = requests.join(answered.select("request_id"), "request_id", "left_anti")
        if requests.isEmpty():
            return answered
    target = versions.version_path(store, (version or 0) + 1)
    work = fresh_path(spark, "page-deletion")
    deletion.judged(requests, now["connected_pages"]).write.parquet(f"{work}/judged")
    judged = spark.read.parquet(f"{work}/judged")
    granted = judged.where("granted")
    deletion.covered(now["live_comments"], granted).write.parquet(f"{work}/covered")
    covered = spark.read.parquet(f"{work}/covered")
    counts = covered.groupBy("page_id").agg(F.count("*").alias("comments"))
    found = F.when(F.col("granted"), F.coalesce("comments", F.lit(0))).otherwise(0).cast("long")
    answers = judged.join(counts, "page_id", "left").select("request_id", "granted", "due_on", found.alias("comments"))
    (answers if answered is None else answers.unionByName(answered)).write.mode("overwrite").parquet(f"{target}/answers")
    text = F.format_string("The data of page %d is deleted: %d comments, their readings and the connection.", "page_id", "comments")
    confirmed = granted.join(answers.select("request_id", "comments"), "request_id")
    confirmed.select("request_id", F.trim("email").alias("to"), text.alias("text")).write.mode("overwrite").parquet(f"{target}/confirmations")
    kept = {
        "connected_pages": now["connected_pages"].join(granted.select("page_id").distinct(), "page_id", "left_anti"),
        "live_comments": deletion.without_comments(now["live_comments"], granted),
        "order_reviews": now["order_reviews"].join(covered.select("comment_id").distinct(), "comment_id", "left_anti"),
    }
    for name, rows in kept.items():
        rows.select(*now[name].columns).write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    versions.publish(spark, store, (version or 0) + 1)
    versions.remove_own(spark, work)
    return spark.read.parquet(f"{target}/answers")


def page_data_deletion(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Answer all ``deletion_requests`` and delete what they cover, in a fresh store unless one is given."""
    store = store or fresh_path(spark, "page-data")
    return delete_page_data(spark, tables.read_table(spark, folder, "deletion_requests"), folder, store)


#: What :func:`page_data_deletion` returns, in DuckDB's SQL.
PAGE_DATA_DELETION_SQL = """
WITH judged AS (
    SELECT r.request_id, r.page_id, p.owner_id, p.page_id IS NOT NULL AS granted,
        CAST(r.requested_at AT TIME ZONE 'UTC' AS DATE) AS asked
    FROM deletion_requests r
    LEFT JOIN connected_pages p ON p.page_id = r.page_id
        AND lower(regexp_replace(p.email, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(r.email, '^\\s+|\\s+$', '', 'g'))
), days AS (
    SELECT request_id, asked + CAST(n AS INTEGER) AS due_on,
        row_number() OVER (PARTITION BY request_id ORDER BY n) AS place
    FROM judged, range(1, 15) t(n)
    WHERE isodow(asked + CAST(n AS INTEGER)) < 6
), covered AS (
    SELECT j.request_id, count(DISTINCT c.comment_id) AS comments
    FROM judged j JOIN live_comments c ON c.page_id = j.page_id OR c.user_id = j.owner_id
    WHERE j.granted
    GROUP BY 1
)
SELECT j.request_id, j.granted, d.due_on, coalesce(c.comments, 0) AS comments
FROM judged j JOIN days d ON d.request_id = j.request_id AND d.place = 7
LEFT JOIN covered c ON c.request_id = j.request_id
"""
