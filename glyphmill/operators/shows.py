"""Live shows found from their comments, and what each viewer ordered in them.

A page's show ends where no comment comes for longer than a pause. Comments are first put together
by page and time slot as long as the pause; two comments in one slot always belong to one show. So
only slots are put in order, however many comments a page has.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE = timedelta(hours=3)


def with_show(comments: DataFrame, pause: timedelta = PAUSE) -> DataFrame:
    """``comments`` with ``show_start``, the time of the first comment of their show."""
    length = pause // timedelta(microseconds=1)
    slotted = comments.withColumn("slot", F.floor(F.unix_micros("commented_at") / length))
    slots = slotted.groupBy("page_id", "slot").agg(F.min("commented_at").alias("first"), F.max("commented_at").alias("last"))
    order = Window.partitionBy("page_id").orderBy("slot")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    starts = slots.withColumn("begins", F.when(silence.isNull() | (silence > length), F.col("first")))
    starts = starts.select("page_id", "slot", F.last("begins", ignorenulls=True).over(order).alias("show_start"))
    return slotted.join(starts, ["page_id", "slot"]).drop("slot")


def order_sheets(comments: DataFrame, orders: DataFrame, pause: timedelta = PAUSE) -> DataFrame:
    """What each viewer ordered in each show: one row per page, show, viewer and item.

    ``comments`` holds each comment once, ``orders`` comment_id, item_code and quantity. Viewers
    without an id count as one.
    """
    placed = with_show(comments.select("page_id", "comment_id", "user_id", "commented_at"), pause)
    return placed.join(orders, "comment_id").groupBy("page_id", "show_start", "user_id", "item_code").agg(
        F.sum("quantity").cast("long").alias("quantity"), F.array_sort(F.collect_set("comment_id")).alias("comment_ids")
    )
