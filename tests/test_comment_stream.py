"""Collecting comments: stops, batch splits, late copies and consent. All rows are made up for the test."""

import glob
import os
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from glyphmill.streaming import comments as stream

PAGES = [(1, True), (2, True), (3, False), (4, None)]


def made_up_comments():
    chance = random.Random(6)
    start = datetime(2025, 3, 1)
    rows = [
        (i, chance.choice([1, 1, 1, 2, 3, 4, 5]), chance.choice([None, 7, 8]), chance.choice([None, "Ånn"]), start + timedelta(hours=chance.randrange(5000)), chance.choice([None, "", "  B12 ", "ĐẶT a1 ❤️"]))
        for i in range(300)
    ]
    rows += chance.sample(rows, 60)
    chance.shuffle(rows)
    return rows


def stored_ids(folder):
    return [i for path in glob.glob(f"{folder}/*.parquet") for i in pq.read_table(path)["comment_id"].to_pylist()]


@pytest.mark.parametrize("pieces,files_per_batch", [(1, 1), (7, 1), (12, 5)])
def test_stops_and_splits_change_nothing(spark, scratch, pieces, files_per_batch):
    rows = made_up_comments()
    pages = spark.createDataFrame(PAGES, "page_id long, consent boolean")
    out_dir, landing = f"{scratch}/shown", f"{scratch}/landing"
    for k in range(pieces):
        spark.createDataFrame(rows[k::pieces], stream.COMMENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if k % 3 == 0 or k == pieces - 1:  # start again from the same folders
            shown = set(stored_ids(out_dir))
            stream.start_comment_ingest(stream.landed_comments(spark, landing, files_per_batch), pages, out_dir, f"{scratch}/checkpoint").awaitTermination()
            assert shown <= set(stored_ids(out_dir))
    want = {(page, i, *rest) for i, page, *rest in rows if page in (1, 2)}
    got = [tuple(r) for r in stream.shown_comments(spark, out_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert len(stored_ids(out_dir)) == len(want)


def test_comments_without_consent_reach_neither_state_nor_output(spark, scratch):
    rows = [(10**15 + i, 3 + i % 2, 7, "Ånn", datetime(2025, 3, 1), f"secret-{i}") for i in range(50)]
    spark.createDataFrame(rows, stream.COMMENT_SCHEMA).write.parquet(f"{scratch}/landing")
    pages = spark.createDataFrame(PAGES, "page_id long, consent boolean")
    query = stream.start_comment_ingest(stream.landed_comments(spark, f"{scratch}/landing", 9), pages, f"{scratch}/shown", f"{scratch}/checkpoint")
    query.awaitTermination()
    assert sum(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) == 0
    kept = [os.path.join(d, f) for top in ("shown", "checkpoint") for d, _, names in os.walk(f"{scratch}/{top}") for f in names]
    assert kept and not any(b"secret-" in open(path, "rb").read() for path in kept)
    assert spark.conf.get(stream.STATE_STORE) != stream.ROCKSDB
    assert stream.shown_comments(spark, f"{scratch}/shown").where(F.col("comment_id") > 0).count() == 0
