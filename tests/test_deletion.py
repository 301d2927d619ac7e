"""Deleting a page's data. All rows are made up for the test, but for the last one's tables."""

import os
from datetime import date, datetime, timedelta, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from glyphmill.operators import deletion
from glyphmill.plans import comments as jobs
from glyphmill.sources import versions

ASKED = datetime(2025, 3, 7, 23, 30, tzinfo=timezone.utc)
PAGES = [(1, "one", 70, "Ann@Example.org", True), (2, "two", None, "éa@example.org", None), (3, "three", 71, None, True)]
COMMENTS = [(10, 1, 5), (10, 1, 5), (11, 2, 70), (12, 3, 70), (13, 3, None), (14, 2, 5), (15, 9, 71)]
REVIEWS = [(10, "A1", 2), (12, None, None), (13, "B2", 1), (14, "B3", 1), (99, "C1", 1)]
REQUESTS = [(100, 1, " ann@EXAMPLE.org\t"), (101, 1, "ann@example.org"), (102, 2, "other@example.org"), (103, 3, None), (104, 8, "x@example.org"), (105, None, "x@example.org")]


@pytest.fixture()
def given(spark, scratch):
    spark.createDataFrame(PAGES, "page_id long, page_name string, owner_id long, email string, consent boolean").write.parquet(f"{scratch}/connected_pages.parquet")
    spark.createDataFrame(COMMENTS, "comment_id long, page_id long, user_id long").write.parquet(f"{scratch}/live_comments.parquet")
    spark.createDataFrame(REVIEWS, "comment_id long, item_code string, quantity int").write.parquet(f"{scratch}/order_reviews.parquet")
    return scratch


def requests(spark, rows):
    return spark.createDataFrame([(*row, ASKED) for row in rows], "request_id long, page_id long, email string, requested_at timestamp")


def contents(spark, folder, store):
    return {name: sorted(map(tuple, rows.collect()), key=str) for name, rows in jobs.stored_tables(spark, folder, store).items()}


def test_deletes_what_granted_requests_cover_and_nothing_else(spark, given):
    store = f"{given}/store"
    got = {r.request_id: (r.granted, r.comments) for r in jobs.delete_page_data(spark, requests(spark, REQUESTS), given, store).collect()}
    assert got == {100: (True, 3), 101: (True, 3), 102: (False, 0), 103: (False, 0), 104: (False, 0), 105: (False, 0)}
    left = contents(spark, given, store)
    assert left["connected_pages"] == sorted(PAGES[1:], key=str)
    assert left["live_comments"] == [(13, 3, None), (14, 2, 5), (15, 9, 71)]
    assert left["order_reviews"] == [(13, "B2", 1), (14, "B3", 1), (99, "C1", 1)]
    sent = spark.read.parquet(f"{versions.version_path(store, 1)}/confirmations").collect()
    assert {r.request_id for r in sent} == {100, 101} and all(r.to.strip().lower() == "ann@example.org" for r in sent)


def test_a_stopped_run_changes_nothing_and_a_rerun_ends_the_same(spark, given, monkeypatch):
    store = f"{given}/store"
    before = contents(spark, given, store)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(versions, "publish", stop)
        with pytest.raises(RuntimeError):
            jobs.delete_page_data(spark, requests(spark, REQUESTS), given, store)
    assert contents(spark, given, store) == before
    first = sorted(map(tuple, jobs.delete_page_data(spark, requests(spark, REQUESTS), given, store).collect()))
    after = contents(spark, given, store)
    again = sorted(map(tuple, jobs.delete_page_data(spark, requests(spark, REQUESTS), given, store).collect()))
    assert again == first and contents(spark, given, store) == after != before
    more = jobs.delete_page_data(spark, requests(spark, [(106, 2, "ÉA@example.org")]), given, store)
    assert {r.request_id: r.comments for r in more.collect()} == {**{r[0]: r[3] for r in first}, 106: 1}
    assert contents(spark, given, store)["live_comments"] == [(13, 3, None), (15, 9, 71)]
    assert versions.earlier_versions(spark, store) == [versions.version_path(store, 1)]


def test_due_on_counts_business_days(spark):
    days = [date(2025, 3, 1) + timedelta(k) for k in range(21)]
    rows = spark.createDataFrame([(d, datetime(d.year, d.month, d.day, 23, 59, tzinfo=timezone.utc)) for d in days], "day date, at timestamp")
    for day, due in rows.select("day", deletion.due_on(F.col("at"))).collect():
        counted = [day + timedelta(k) for k in range(1, 15) if (day + timedelta(k)).weekday() < 5]
        assert due == counted[6]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    con = duckdb.connect()
    for name in ("deletion_requests", "connected_pages", "live_comments"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    got = jobs.page_data_deletion(spark, folder)
    want = con.sql(jobs.PAGE_DATA_DELETION_SQL).select(*got.columns).fetchall()
    assert sorted(map(tuple, got.collect())) == sorted(want)
