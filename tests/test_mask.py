"""Outside fill, classification and counts on hand-worked rasters."""

import re
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.operators import counts, mask, paint, validate
from glyphmill.plans import grid as grid_jobs
from rasters import CASES, VARIANTS_SQL, hand_grid


@pytest.fixture(scope="module")
def masks(spark):
    return mask.image_masks(validate.usable_grid(hand_grid(spark))).cache()


def test_hand_cases_counts(spark, masks):
    totals = {r["image_id"]: r for r in counts.pixel_class_totals(masks).collect()}
    variants = spark.sql(VARIANTS_SQL)
    colours = {(r["image_id"], r["variant"]): r for r in counts.variant_colour_counts(masks, variants).collect()}
    assert set(totals) == set(CASES)
    for name, (_expr, outside, enclosed, black, opaque) in CASES.items():
        row = totals[name]
        assert (row["outside"], row["enclosed"], row["opaque"]) == (outside, enclosed, opaque), name
        assert row["outside"] + row["enclosed"] + row["faint"] + row["outline"] == 1024
        assert colours[(name, "white-outline")]["black"] == black, name
        assert colours[(name, "white-solid")]["black"] == 0
        assert colours[(name, "white-solid")]["white"] == opaque


def test_opaque_counts_report_line(spark, masks):
    rows = counts.opaque_counts(masks, spark.sql(VARIANTS_SQL)).collect()
    assert len(rows) == 2 * len(CASES)
    by_key = {(r["image_id"], r["variant"]): r for r in rows}
    assert by_key[("blank", "white-outline")]["opaque"] == 0
    assert by_key[("ring", "white-solid")]["summary"] == "white-solid: 256 opaque pixels, hotspot (12, 2)"


def test_classify_per_pixel(spark):
    grid = hand_grid(spark).filter(F.col("image_id").isin("threshold", "ring"))
    masked = mask.outside_mask(validate.usable_grid(grid))
    painted = paint.classify_pixels(masked, spark.sql(VARIANTS_SQL))
    rows = {(r["image_id"], r["variant"], r["x"], r["y"]): r["color"] for r in painted.collect()}
    white = (255, 255, 255)
    assert tuple(rows[("threshold", "white-outline", 10, 10)]) == white
    assert tuple(rows[("threshold", "white-outline", 11, 10)]) == (0, 0, 0)
    assert tuple(rows[("threshold", "white-solid", 11, 10)]) == white
    assert rows[("threshold", "white-outline", 0, 0)] is None
    assert tuple(rows[("ring", "white-outline", 15, 15)]) == white


def test_repeats_and_order_do_not_matter(spark, masks):
    grid = hand_grid(spark)
    noisy = grid.unionByName(grid.filter(F.col("image_id") == "snake")).orderBy(F.rand(7))
    again = mask.image_masks(validate.usable_grid(noisy))
    left = {r["image_id"]: list(r["outside"]) for r in masks.collect()}
    right = {r["image_id"]: list(r["outside"]) for r in again.collect()}
    assert left == right


def test_invalid_images_are_dropped(spark):
    base = hand_grid(spark).filter(F.col("image_id") == "ring")

    def variant(name, df):
        return df.withColumn("image_id", F.lit(name))

    conflict = variant("conflict", base).unionByName(
        variant("conflict", base.filter("x = 3 AND y = 3").withColumn("alpha", F.lit(7).cast("smallint")))
    )
    missing = variant("missing", base.filter("NOT (x = 0 AND y = 0)"))
    bad = variant("bad", base).withColumn(
        "alpha", F.when((F.col("x") == 1) & (F.col("y") == 1), F.lit(300)).otherwise(F.col("alpha")).cast("smallint")
    )
    null_alpha = variant("null_alpha", base).withColumn(
        "alpha", F.when((F.col("x") == 2) & (F.col("y") == 2), F.lit(None)).otherwise(F.col("alpha")).cast("smallint")
    )
    stray = variant("stray", base).unionByName(variant("stray", base.filter("x = 0 AND y = 0").withColumn("x", F.lit(40))))
    repeated = variant("repeated", base).unionByName(variant("repeated", base))
    grid = conflict.unionByName(missing).unionByName(bad).unionByName(null_alpha).unionByName(stray).unionByName(repeated)
    report = {r["image_id"]: r for r in validate.grid_report(grid).collect()}
    assert report["conflict"]["conflicts"] == 1 and not report["conflict"]["valid"]
    assert report["missing"]["missing"] == 1 and not report["missing"]["valid"]
    assert report["bad"]["bad_alpha"] == 1 and not report["bad"]["valid"]
    assert report["null_alpha"]["bad_alpha"] == 1 and not report["null_alpha"]["valid"]
    assert report["stray"]["out_of_grid"] == 1 and not report["stray"]["valid"]
    assert report["repeated"]["repeated_rows"] == 1024 and report["repeated"]["valid"]
    usable = validate.usable_grid(grid)
    assert {r["image_id"] for r in usable.select("image_id").distinct().collect()} == {"repeated"}
    assert usable.count() == 1024


def test_wide_grid_words_cross_boundaries(spark):
    # A 130 x 5 grid: a wall at x = 100 splits the background; a closed box spans word boundaries.
    expr = "if(x = 100 OR (y IN (1, 3) AND x BETWEEN 60 AND 70) OR (x IN (60, 70) AND y BETWEEN 1 AND 3), 255, 0)"
    grid = spark.sql(
        "SELECT 'wide' AS image_id, 'w' AS icon_set, 130 AS width, 5 AS height, CAST(x AS INT) x, CAST(y AS INT) y, "
        f"CAST({expr} AS SMALLINT) alpha FROM (SELECT explode(sequence(0, 129)) AS x) LATERAL VIEW explode(sequence(0, 4)) g AS y"
    )
    row = mask.image_masks(validate.usable_grid(grid)).collect()[0]
    assert row["enclosed"] == 9
    assert row["outline"] == 5 + 2 * 11 + 2
    assert row["outside_pixels"] == 650 - row["outline"] - 9


def test_grid_plans_pre_aggregate_before_every_shuffle(spark):
    # A hot image or a group of copies must not land whole in one task: every
    # exchange over the grid sits on top of a partial aggregate, nothing is
    # repartitioned by image first, and a string aggregate only sorts rows that a
    # hash aggregate has already reduced.
    grid = hand_grid(spark)
    report = validate.grid_report(grid)
    masks = mask.delivered_masks(grid)
    for df in (report, masks):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "REPARTITION_BY_COL" not in plan
        lines = plan.splitlines()
        for n, line in enumerate(lines):
            if "SortAggregate" in line:
                below = next(x for x in lines[n + 1 :] if not any(step in x for step in ("Sort", "Exchange", "Project")))
                assert "HashAggregate" in below, below
            if "Exchange hashpartitioning" in line:
                below = lines[n + 1] if n + 1 < len(lines) else ""
                assert "Aggregate" in below and "partial_" in below or "functions=[]" in below, below


def test_masks_from_raw_grid_match_masks_from_usable_rows(spark, masks):
    grid = hand_grid(spark)
    noisy = grid.unionByName(grid).unionByName(grid.filter(F.col("image_id") == "ring"))
    raw = mask.delivered_masks(noisy)
    cols = ["image_id", "icon_set", "width", "height", "outside", "pixels", "enclosed", "faint", "outline", "opaque"]
    want = {r["image_id"]: tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in cols) for r in masks.collect()}
    got = {r["image_id"]: tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in cols) for r in raw.collect()}
    assert got == want


def test_masks_keep_the_images_that_the_report_calls_valid(spark):
    ring = hand_grid(spark).filter("image_id = 'ring'")
    spot = "x = 3 AND y = 4"

    def other(name, column, value):  # the same pixel once more, with another value
        return ring.unionByName(ring.where(spot).withColumn(column, F.expr(value))).withColumn("image_id", F.lit(name))

    faults = [
        other("alpha", "alpha", "cast(7 as smallint)"),
        other("set", "icon_set", "'another'"),
        other("no set", "icon_set", "cast(null as string)"),
        other("size", "width", "33"),
        other("null", "alpha", "cast(null as smallint)"),
        other("range", "alpha", "cast(256 as smallint)"),
        other("stray", "x", "-1"),
        other("set and gap", "icon_set", "'another'").where("NOT (x = 5 AND y = 4)"),
        ring.where(f"NOT ({spot})").withColumn("image_id", F.lit("gap")),
        ring.withColumn("icon_set", F.expr("if(x < 9, 'a', 'b')")).withColumn("image_id", F.lit("two sets")),
    ]
    grid = ring
    for fault in faults:
        grid = grid.unionByName(fault)
    valid = {r.image_id for r in validate.valid_images(validate.grid_report(grid)).collect()}
    masks = {r.image_id: (r.opaque, r.icon_set) for r in mask.delivered_masks(grid).collect()}
    assert set(masks) == valid == {"ring", "two sets"}
    assert masks["two sets"] == (256, "a")


def test_counts_scan_the_grid_once(spark, data_dir):
    plan = grid_jobs.opaque_counts(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[image_id", plan)) == 1


def test_what_reads_the_fill_does_not_repeat_it(spark):
    # A search over the pixels of each image must not carry a copy of the fill in its condition.
    variants = spark.sql("SELECT 'solid' AS variant, true AS silhouette")
    masks = mask.delivered_masks(hand_grid(spark))
    for found in (counts.hotspot_transparent_cursors(masks, variants), mask.enclosed_pixels(masks)):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("MapInArrow") == 1


def test_fill_of_any_size_matches_single_steps(spark):
    rng = np.random.default_rng(3)
    for width, height in ((1, 1), (7, 3), (63, 9), (64, 9), (130, 40)):
        free = rng.random((5, height, width)) < 0.7
        want = free.copy()
        want[:, 1:-1, 1:-1] = False
        for _ in range(width * height):
            wide = np.pad(want, ((0, 0), (1, 1), (1, 1)))
            want = free & (want | wide[:, 2:, 1:-1] | wide[:, :-2, 1:-1] | wide[:, 1:-1, 2:] | wide[:, 1:-1, :-2])
        per_row = -(-width // 63)
        bits = np.pad(free, ((0, 0), (0, 0), (0, per_row * 63 - width))).reshape(5, height, per_row, 63)
        words = (bits * (np.uint64(1) << np.arange(63, dtype=np.uint64))).sum(3, dtype=np.uint64)
        got = (mask.reached(words, width)[..., None] >> np.arange(63, dtype=np.uint64)) & np.uint64(1)
        assert (got.reshape(5, height, -1)[:, :, :width] == want).all()


def test_holes_of_a_wide_drawing_keep_their_places(spark):
    # A 130 x 5 grid with a box whose inside crosses from one word to the next.
    box = "y IN (1, 3) AND x BETWEEN 60 AND 70 OR x IN (60, 70) AND y = 2"
    grid = spark.sql(
        "SELECT 'wide' AS image_id, 'w' AS icon_set, 130 AS width, 5 AS height, CAST(x AS INT) x, CAST(y AS INT) y, "
        f"CAST(if({box}, 255, 0) AS SMALLINT) alpha FROM (SELECT explode(sequence(0, 129)) AS x) LATERAL VIEW explode(sequence(0, 4)) g AS y"
    )
    holes = mask.enclosed_pixels(mask.delivered_masks(grid))
    assert sorted((r.x, r.y) for r in holes.collect()) == [(x, 2) for x in range(61, 70)]


def test_only_images_with_odd_rows_are_checked_row_by_row(spark, scratch, monkeypatch):
    ring = hand_grid(spark).filter("image_id = 'ring'")
    corner = "x = 0 AND y = 0"
    parts = {
        "plain": ring,
        "no-set": ring.withColumn("icon_set", F.lit(None).cast("string")),
        "repeated": ring.unionByName(ring.filter(corner)),
        "two-sets": ring.withColumn("icon_set", F.expr(f"if({corner}, 'other', icon_set)")),
        "conflict": ring.unionByName(ring.filter(corner).withColumn("alpha", F.lit(7).cast("smallint"))),
        "missing": ring.filter(f"NOT ({corner})"),
    }
    grid = reduce(DataFrame.unionByName, [rows.withColumn("image_id", F.lit(name)) for name, rows in parts.items()])
    grid.write.parquet(f"{scratch}/alpha_grid.parquet")
    looked_at = []
    every = validate.distinct_grid_rows
    want = every(grid).join(validate.grid_report(grid), "image_id")
    monkeypatch.setattr(validate, "distinct_grid_rows", lambda rows: looked_at.append(rows) or every(rows))
    report = grid_jobs.quarantine_alpha_grid(spark, scratch, f"{scratch}/split")
    assert {r.image_id for r in looked_at[0].select("image_id").distinct().collect()} == set(parts) - {"plain", "no-set"}
    got = spark.read.parquet(f"{scratch}/split/rows").select(want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert {r.image_id for r in report.where("valid").collect()} == {"plain", "no-set", "repeated", "two-sets"}
