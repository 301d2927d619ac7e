"""The versioned asset table: upserts by (image_id, variant, format), reruns change nothing."""

import os

from glyphmill.plans import builds

SCHEMA = "image_id STRING, variant STRING, format STRING, file_name STRING, content BINARY"


def _rows(spark, items):
    return spark.createDataFrame([(i, v, f, f"{v}.{f}", bytearray(c)) for i, v, f, c in items], SCHEMA)


def _table(df):
    return sorted((r["image_id"], r["variant"], r["format"], bytes(r["content"])) for r in df.collect())


def test_upsert_replaces_adds_and_keeps(spark, scratch):
    table = os.path.join(scratch, "assets")
    assert builds.current_assets(spark, table) is None
    first = [("a", "s", "cur", b"1"), ("a", "s", "ico", b"2"), ("b", "s", "cur", b"3")]
    builds.upsert_assets(spark, table, _rows(spark, first))
    second = [("a", "s", "cur", b"9"), ("c", "s", "cur", b"4")]
    builds.upsert_assets(spark, table, _rows(spark, second))
    want = [("a", "s", "cur", b"9"), ("a", "s", "ico", b"2"), ("b", "s", "cur", b"3"), ("c", "s", "cur", b"4")]
    assert _table(builds.current_assets(spark, table)) == sorted(want)
    builds.upsert_assets(spark, table, _rows(spark, second))
    assert _table(builds.current_assets(spark, table)) == sorted(want)
    assert builds.latest_version(spark, table) == 3


def test_empty_rebuild_keeps_table(spark, scratch):
    table = os.path.join(scratch, "assets")
    builds.upsert_assets(spark, table, _rows(spark, [("a", "s", "cur", b"1")]))
    builds.upsert_assets(spark, table, _rows(spark, []))
    assert _table(builds.current_assets(spark, table)) == [("a", "s", "cur", b"1")]
