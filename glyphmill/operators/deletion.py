"""Requests to delete a page's data: which are granted, by when, and what they cover.

A request is granted if the page is connected under the address that it names, ignoring case and
outer white space. It covers every comment on the page, and those that the page's owner wrote on
any page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUSINESS_DAYS = 7


def address(email: Column) -> Column:
    return F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))


def due_on(requested_at: Column, days: int = BUSINESS_DAYS) -> Column:
    """The date ``days`` business days (Monday to Friday) after the UTC date of ``requested_at``.

    From a weekend the count starts like from the Friday before.
    """
    date = F.date_from_unix_date(F.floor(F.unix_micros(requested_at) / 86_400_000_000).cast("int"))
    weekday = F.weekday(date)  # Monday is 0
    working = F.least(weekday, F.lit(4))
    weekends = F.floor((working + days) / 5).cast("int")
    return F.date_add(date, (working - weekday + days + 2 * weekends).cast("int"))


def judged(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """``requests`` with due_on, granted, and the owner_id of the page if granted."""
    known = pages.select("page_id", address(F.col("email")).alias("known_email"), "owner_id")
    same = F.coalesce(address(F.col("email")) == F.col("known_email"), F.lit(False))
    rows = requests.join(known, "page_id", "left").withColumn("granted", same)
    owner = F.when(F.col("granted"), F.col("owner_id"))
    return rows.select("request_id", "page_id", "email", "granted", owner.alias("owner_id"), due_on(F.col("requested_at")).alias("due_on"))


def covered(comments: DataFrame, granted: DataFrame) -> DataFrame:
    """page_id of each granted request's page, with the distinct comment_ids it covers."""
    pages = granted.select("page_id", "owner_id").distinct()
    own = comments.select("comment_id", "page_id", "user_id")
    on_page = own.join(pages.select("page_id"), "page_id").select("page_id", "comment_id")
    by_owner = own.select("comment_id", "user_id").join(pages.select("page_id", F.col("owner_id").alias("user_id")), "user_id")
    return on_page.unionByName(by_owner.select("page_id", "comment_id")).distinct()


def without_comments(comments: DataFrame, granted: DataFrame) -> DataFrame:
    """``comments`` without those that granted requests cover, and without their copies."""
    kept = comments.join(granted.select("page_id").distinct(), "page_id", "left_anti")
    owners = granted.where("owner_id IS NOT NULL").select(F.col("owner_id").alias("user_id")).distinct()
    return kept.join(owners, "user_id", "left_anti").select(*comments.columns)
