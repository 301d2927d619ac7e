"""Orders read from comments. The comments written out here are made up for the test."""

import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from glyphmill.functions import orders as text
from glyphmill.operators import orders
from glyphmill.operators.shows import order_sheets
from glyphmill.plans import comments as jobs

SAID = [("mine {} x 3", 3), ("i want 2 {}", 2), ("{} please", 1), ("two {} for me", 2), ("how much is {}?", None), ("cancel {}", None), ("{} x5", 5)]


def made_up(count=210):
    comments, reviews = [], []
    for i in range(count):
        said, quantity = SAID[i % len(SAID)]
        code = f"{'ABCD'[i % 4]}{i % 29 + 1}"
        comments.append((i, said.format([code, code.lower(), f"{code[0]}-{code[1:]}", f"{code[0]} {code[1:]}"][i // 7 % 4])))
        reviews.append((i, code if quantity else None, quantity))
    return comments, reviews


def test_reads_what_it_learned(spark):
    comments, reviews = made_up()
    more = [(1000, "MINE b7 x 3!"), (1001, "how much is A1?"), (1002, None), (1003, ""), (1004, "hello 12"), (1005, "two c4 for me " + "hello " * 3000)]
    rows = spark.createDataFrame(comments + more + comments[:40], "comment_id long, message string").repartition(3)
    got = sorted(map(tuple, orders.read_orders(rows, spark.createDataFrame(reviews + reviews[:9], "comment_id long, item_code string, quantity int")).collect()))
    assert got == [r for r in reviews if r[1]] + [(1000, "B7", 3), (1005, "C4", 2)]


def test_no_reader_knows_the_reviews_of_its_own_fold(spark, monkeypatch):
    comments, reviews = made_up(60)
    seen = []
    monkeypatch.setattr(orders, "learned", lambda reviewed: seen.append({m for m, _ in reviewed}))
    own = spark.createDataFrame([(i, f"{m} {i}!", [(c, q)] if c else []) for (i, m), (_, c, q) in zip(comments, reviews)], "comment_id long, message string, orders array<struct<item_code: string, quantity: int>>")
    orders.readers(own)
    folds = {row.message: row.fold for row in own.select("message", orders.fold(own["comment_id"]).alias("fold")).collect()}
    assert seen == [{m for m, fold in folds.items() if fold != k} for k in range(orders.FOLDS)]


def test_codes_are_normalised():
    assert [m.code for m in text.mentions("b12 B-7, c 03; xB4 A5b 7d8 k9x É1 é a1")] == ["B12", "B7", "C3", "A1"]


def test_without_reviews_nothing_is_ordered(spark):
    comments = spark.createDataFrame([(1, "mine A1")], "comment_id long, message string")
    assert orders.read_orders(comments, spark.createDataFrame([], "comment_id long, item_code string, quantity int")).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_reviewed_comments_are_read_right(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    reviews = [tuple(r) for r in spark.read.parquet(f"{folder}/order_reviews.parquet").collect()]
    wanted, reviewed = {r for r in reviews if r[1]}, {r[0] for r in reviews}
    got = [tuple(r) for r in jobs.comment_order_parsing(spark, folder).collect()]
    assert len({r[:2] for r in got}) == len(got) and min(r[2] for r in got) >= 1
    read = {r for r in got if r[0] in reviewed}
    assert len(read & wanted) >= 0.95 * len(read) and len(read & wanted) >= 0.95 * len(wanted)


def test_sheets_list_orders_by_show(spark):
    chance = random.Random(8)
    start = datetime(2025, 3, 1, tzinfo=timezone.utc)
    hours = [0, 1, 4, 7, 7.01, 30, 33, 36.0001] + [100 + 2.9 * k for k in range(9)]  # a pause of exactly three hours ends no show
    comments = [(i, chance.choice([1, 1, 1, 2]), chance.choice([None, 5, 6]), start + timedelta(hours=chance.choice(hours))) for i in range(80)]
    orders = [(i, code, chance.randint(1, 4)) for i in range(0, 80, 2) for code in chance.sample(["A1", "B2", "C3"], 2)]
    wanted = {}
    for page in (1, 2):
        shows, last = {}, None
        for at in sorted({c[3] for c in comments if c[1] == page}):
            begins = at if last is None or at - last > timedelta(hours=3) else begins
            shows[at] = begins
            last = at
        for i, own, user, at in comments:
            for comment, code, quantity in orders:
                if own == page and comment == i:
                    row = wanted.setdefault((page, shows[at], user, code), [0, []])
                    row[0] += quantity
                    row[1].append(i)
    given = spark.createDataFrame(comments, "comment_id long, page_id long, user_id long, commented_at timestamp").repartition(3)
    got = order_sheets(given, spark.createDataFrame(orders, "comment_id long, item_code string, quantity int")).collect()
    assert {(r.page_id, r.show_start.replace(tzinfo=timezone.utc), r.user_id, r.item_code): [r.quantity, r.comment_ids] for r in got} == wanted
    assert len(got) == len(wanted)


def test_order_sheets_hold_each_order_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    sheets = jobs.build_order_sheets(spark, folder).collect()
    pages = {r.page_id for r in spark.read.parquet(f"{folder}/connected_pages.parquet").where("consent").collect()}
    own = {r.comment_id for r in spark.read.parquet(f"{folder}/live_comments.parquet").collect() if r.page_id in pages}
    read = sorted((r.comment_id, r.item_code) for r in jobs.comment_order_parsing(spark, folder).collect() if r.comment_id in own)
    assert sorted((i, r.item_code) for r in sheets for i in r.comment_ids) == read and {r.page_id for r in sheets} <= pages
