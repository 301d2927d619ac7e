"""Streaming jobs: final results equal the batch jobs, and a restart adds nothing."""

import os

from pyspark.sql import functions as F

from glyphmill.plans import builds
from glyphmill.operators import counts, mask, validate
from glyphmill.streaming import builds as streams
from rasters import VARIANTS_SQL, hand_grid


def test_grid_stream_emits_and_withdraws(spark, scratch):
    grid = hand_grid(spark).filter(F.col("image_id").isin("ring", "dot", "snake"))
    spoiled = grid.filter("image_id = 'dot' AND x = 5 AND y = 5").withColumn("alpha", F.lit(9).cast("smallint"))
    landing = os.path.join(scratch, "landing")
    # First the grids arrive (complete, so dot is reported), then a conflicting dot pixel lands.
    grid.coalesce(1).write.option("maxRecordsPerFile", 700).parquet(os.path.join(landing, "a"))
    spoiled.coalesce(1).write.parquet(os.path.join(landing, "b"))
    variants = spark.sql(VARIANTS_SQL)
    args = dict(
        grids_dir=os.path.join(scratch, "grids"),
        events_dir=os.path.join(scratch, "events"),
        checkpoint=os.path.join(scratch, "ckpt"),
    )
    source = streams.landed_grid(spark, landing + "/*", files_per_batch=1)
    streams.start_grid_opaque_counts(source, variants, **args).awaitTermination()
    result = {(r["image_id"], r["variant"]): r["opaque"] for r in streams.current_grid_opaque_counts(spark, args["events_dir"]).collect()}
    batch = counts.opaque_counts(mask.image_masks(validate.usable_grid(grid.unionByName(spoiled))), variants)
    assert result == {(r["image_id"], r["variant"]): r["opaque"] for r in batch.collect()}
    assert ("dot", "white-solid") not in result and result[("snake", "white-solid")] == 559
    events = spark.read.parquet(args["events_dir"]).count()
    streams.start_grid_opaque_counts(streams.landed_grid(spark, landing + "/*"), variants, **args).awaitTermination()
    assert spark.read.parquet(args["events_dir"]).count() == events


def test_report_stream_matches_batch(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    listing = spark.read.parquet(os.path.join(folder, "artwork_files.parquet"))
    landing = os.path.join(scratch, "files")
    listing.coalesce(1).write.option("maxRecordsPerFile", 10).parquet(landing)
    variants = spark.read.parquet(os.path.join(folder, "style_variants.parquet"))
    args = dict(
        table_dir=os.path.join(scratch, "report"),
        quarantine_dir=os.path.join(scratch, "quarantine"),
        checkpoint=os.path.join(scratch, "ckpt"),
    )
    streams.start_opaque_report(streams.landed_listing(spark, landing, 1), variants, **args).awaitTermination()
    got = sorted(tuple(r) for r in streams.read_batches(spark, args["table_dir"]).collect())
    want = sorted(tuple(r) for r in builds.opaque_report(spark, folder).collect())
    assert got == want
    streams.start_opaque_report(streams.landed_listing(spark, landing, 1), variants, **args).awaitTermination()
    assert sorted(tuple(r) for r in streams.read_batches(spark, args["table_dir"]).collect()) == want
    quarantined = {r["image_id"] for r in streams.read_batches(spark, args["quarantine_dir"]).collect()}
    assert quarantined == {r["image_id"] for r in builds.undecodable_files(spark, folder).collect()}


def test_grid_stream_on_odd_table_matches_batch(spark, data_dir, scratch):
    # The odd table holds repeated rows, conflicting pixels, mixed sizes and gaps;
    # every image there also has a NULL alpha, so NULL becomes 0 and values above 255
    # become 255 to keep some images clean. Spread over many files, an image's rows
    # arrive in several batches.
    grid = spark.read.parquet(os.path.join(data_dir, "odd", "alpha_grid.parquet")).withColumn(
        "alpha", F.least(F.coalesce("alpha", F.lit(0)), F.lit(255)).cast("smallint")
    )
    landing = os.path.join(scratch, "landing")
    grid.coalesce(1).write.option("maxRecordsPerFile", 25000).parquet(landing)
    variants = spark.read.parquet(os.path.join(data_dir, "odd", "style_variants.parquet"))
    args = dict(
        grids_dir=os.path.join(scratch, "grids"),
        events_dir=os.path.join(scratch, "events"),
        checkpoint=os.path.join(scratch, "ckpt"),
    )
    streams.start_grid_opaque_counts(streams.landed_grid(spark, landing, 3), variants, **args).awaitTermination()
    got = streams.current_grid_opaque_counts(spark, args["events_dir"])
    want = counts.opaque_counts(mask.image_masks(validate.usable_grid(grid)), variants)
    cols = ["image_id", "variant", "opaque", "summary"]
    expected = sorted(map(tuple, want.select(*cols).collect()))
    assert expected and sorted(map(tuple, got.select(*cols).collect())) == expected


def test_a_landed_file_is_decoded_on_all_cores(spark):
    images = spark.range(1000).selectExpr("CAST(id AS STRING) AS image_id", "CAST('' AS BINARY) AS content").coalesce(1)
    parts = streams.spread(images).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == spark.sparkContext.defaultParallelism and max(r["count"] for r in parts) < 1000
