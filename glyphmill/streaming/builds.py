"""Continuous builds as files land, and opaque counts over a pixel stream.

All three jobs are Structured Streaming queries whose micro-batches run the same
batch operators as the bulk jobs, through ``foreachBatch``. Every batch writes
its output under ``batch=<id>`` with overwrite, so a batch that is replayed after
a restart (the checkpoint records which batches committed) replaces its own
output instead of adding to it: a restart neither loses nor repeats rows.

* :func:`start_cursor_builds` turns landed artwork files into assets and writes
  each asset file; undecodable files go to a quarantine table.
* :func:`start_opaque_report` appends the report line per image and style; a
  file is complete when it lands, so a line is never revised.
* :func:`start_grid_opaque_counts` receives pixel rows that may arrive spread
  over batches, repeated or conflicting. Each image keeps its own streaming state
  (``applyInPandasWithState`` keyed by ``image_id``), so a batch only loads the
  state of the images it touches, never the rows received before. When an image's
  grid becomes complete and clean, its rows go through the batch mask and count
  operators and its counts are appended; when a later row spoils a reported
  image, a withdrawal is appended. :func:`current_grid_opaque_counts` reads the
  latest event per image.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from glyphmill.operators import counts, mask, validate
from glyphmill.plans import builds
from glyphmill.sources import files
from glyphmill.sources.assets import write_assets
from glyphmill.sources.tables import LANDING_ROOT

LISTING_SCHEMA = "path string, modified_at timestamp, length bigint, content binary"
GRID_SCHEMA = "image_id string, icon_set string, width int, height int, x int, y int, alpha smallint"


def landed_listing(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Listing rows (``path, modified_at, length, content``) as Parquet files land."""
    return spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def landed_grid(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Alpha-grid pixel rows as Parquet files land."""
    return spark.readStream.schema(GRID_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def spread(images: DataFrame) -> DataFrame:
    """The files of a batch dealt to all cores: they land in few and small tables, and decoding them is the work."""
    return images.repartition(images.sparkSession.sparkContext.defaultParallelism)


def _batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/batch={batch_id}"


def start_cursor_builds(
    listing: DataFrame,
    variants: DataFrame,
    out_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Build and write assets for every landed PNG; quarantine undecodable files."""

    def run(batch: DataFrame, batch_id: int) -> None:
        images = spread(files.select_images(batch, "*.png", LANDING_ROOT))
        good, bad = builds.decodable_images(images)
        bad.write.mode("overwrite").parquet(_batch_path(quarantine_dir, batch_id))
        assets, _ = builds.build_from_decoded(good, variants)
        assets.write.mode("overwrite").parquet(_batch_path(table_dir, batch_id))
        stored = batch.sparkSession.read.schema(assets.schema).parquet(_batch_path(table_dir, batch_id))
        write_assets(stored, out_dir)

    writer = listing.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_opaque_report(
    listing: DataFrame,
    variants: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the report line per landed decodable image and style."""

    def run(batch: DataFrame, batch_id: int) -> None:
        images = spread(files.select_images(batch, "*.png", LANDING_ROOT))
        good, bad = builds.decodable_images(images)
        bad.write.mode("overwrite").parquet(_batch_path(quarantine_dir, batch_id))
        masks = mask.word_masks(good)
        report = counts.opaque_counts(masks, variants)
        report.write.mode("overwrite").parquet(_batch_path(table_dir, batch_id))

    writer = listing.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Per-image stream state: the distinct pixels received so far, so it is bounded by the grid
# size, not by how often rows are delivered. ``pos`` (y * width + x, as steps from one to the
# next), ``alpha`` and ``owner`` (an index into ``icon_sets``) are compressed arrays; a whole drawing
# takes a few hundred bytes. Conflicts, rows outside the grid, bad alpha and a second size can
# never be undone by later rows: such an image keeps only ``broken`` and drops its pixels.
GRID_STATE_SCHEMA = (
    "width int, height int, broken boolean, reported boolean, pos binary, alpha binary, owner binary, icon_sets array<string>"
)
GRID_EVENT_SCHEMA = (
    "image_id string, icon_set string, width int, height int, x int, y int, alpha smallint, complete boolean"
)


class GridPixels:
    """The pixels of one image received so far, by ascending position."""

    def __init__(self, pos=b"", alpha=b"", owner=b"", icon_sets=()):
        self.pos = np.cumsum(np.frombuffer(zlib.decompress(pos), np.int64)) if pos else np.zeros(0, np.int64)
        self.alpha = np.frombuffer(zlib.decompress(alpha), np.uint8) if alpha else np.zeros(0, np.uint8)
        self.owner = np.frombuffer(zlib.decompress(owner), np.int32) if owner else np.zeros(0, np.int32)
        self.icon_sets = list(icon_sets)

    def packed(self) -> tuple:
        arrays = np.diff(self.pos, prepend=0), self.alpha, self.owner
        return *(zlib.compress(a.tobytes(), 1) for a in arrays), self.icon_sets

    def add(self, pos: np.ndarray, alpha: np.ndarray, icon_set: pd.Series) -> bool:
        """Take more pixels in; False if a position is then held with two values."""
        codes, names = pd.factorize(icon_set, use_na_sentinel=False)
        names = [None if pd.isna(name) else name for name in names]
        self.icon_sets += [name for name in names if name not in self.icon_sets]
        owner = np.array([self.icon_sets.index(name) for name in names], np.int32)[codes]
        pos, alpha, owner = (np.concatenate(both) for both in ((self.pos, pos), (self.alpha, alpha), (self.owner, owner)))
        order = np.argsort(pos, kind="stable")
        pos, alpha, owner = pos[order], alpha[order], owner[order]
        again = pos[1:] == pos[:-1]
        if (again & ((alpha[1:] != alpha[:-1]) | (owner[1:] != owner[:-1]))).any():
            return False
        first = np.append(True, ~again)
        self.pos, self.alpha, self.owner = pos[first], alpha[first], owner[first]
        return True


def _merge_rows(state: tuple, rows: pd.DataFrame) -> tuple:
    """Fold one batch of an image's rows into its state tuple."""
    width, height, broken, reported, known = state
    if broken or not len(rows):
        return state
    widths, heights, x, y = (rows[c].to_numpy() for c in ("width", "height", "x", "y"))
    if width is None:
        width, height = int(widths[0]), int(heights[0])
    one_size = (widths == width).all() and (heights == height).all()
    inside = ((x >= 0) & (x < width) & (y >= 0) & (y < height)).all()
    if not (one_size and inside and rows["alpha"].between(0, 255).all()):
        return width, height, True, reported, GridPixels()
    pos = y.astype(np.int64) * width + x
    if not known.add(pos, rows["alpha"].to_numpy().astype(np.uint8), rows["icon_set"]):
        return width, height, True, reported, GridPixels()
    return width, height, False, reported, known


def _track_grid(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit an image's rows once its grid is complete, or a withdrawal once spoiled."""
    (image_id,) = key
    if state.exists:
        width, height, broken, reported, *pixels = state.get
        current = (width, height, broken, reported, GridPixels(*pixels))
    else:
        current = (None, None, False, False, GridPixels())
    for rows in batches:
        current = _merge_rows(current, rows)
    width, height, broken, reported, known = current
    complete = not broken and len(known.pos) == width * height
    if complete and not reported:
        yield pd.DataFrame(
            {
                "image_id": image_id,
                "icon_set": np.array(known.icon_sets, object)[known.owner],
                "width": width,
                "height": height,
                "x": (known.pos % width).astype("int32"),
                "y": (known.pos // width).astype("int32"),
                "alpha": known.alpha.astype("int16"),
                "complete": True,
            }
        )
        reported = True
    elif broken and reported:
        yield pd.DataFrame(
            {"image_id": [image_id], "icon_set": [None], "width": [width], "height": [height],
             "x": [None], "y": [None], "alpha": [None], "complete": [False]}
        )
        reported = False
    state.update((width, height, broken, reported, *known.packed()))


def start_grid_opaque_counts(
    pixels: DataFrame,
    variants: DataFrame,
    grids_dir: str,
    events_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Track each image's grid in streaming state and emit or withdraw its counts.

    The stateful step shuffles the batch's rows on ``image_id`` once; the state
    store lives under the query's checkpoint. Each batch writes the grids that
    completed in it to ``grids_dir`` (cutting the lineage back to the state
    store), then appends their counts and any withdrawals to ``events_dir``.
    """
    tracked = pixels.select(*validate.GRID_COLUMNS).groupBy("image_id").applyInPandasWithState(
        _track_grid,
        outputStructType=GRID_EVENT_SCHEMA,
        stateStructType=GRID_STATE_SCHEMA,
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(_batch_path(grids_dir, batch_id))
        changed = spark.read.parquet(_batch_path(grids_dir, batch_id))
        done = changed.filter("complete").select(*validate.GRID_COLUMNS)
        result = counts.opaque_counts(mask.image_masks(done), variants)
        shown = result.select("image_id", "variant", "opaque", "summary", F.lit(True).alias("valid"))
        withdrawn = changed.filter(~F.col("complete")).select(
            "image_id",
            F.lit(None).cast("string").alias("variant"),
            F.lit(None).cast("long").alias("opaque"),
            F.lit(None).cast("string").alias("summary"),
            F.lit(False).alias("valid"),
        )
        events = shown.unionByName(withdrawn).withColumn("event_batch", F.lit(batch_id).cast("long"))
        events.write.mode("overwrite").parquet(_batch_path(events_dir, batch_id))

    writer = tracked.writeStream.outputMode("update").foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_grid_opaque_counts(spark: SparkSession, events_dir: str) -> DataFrame:
    """The latest state per image: its count rows while valid, nothing once withdrawn."""
    events = spark.read.parquet(events_dir)
    latest = events.groupBy("image_id").agg(F.max("event_batch").alias("event_batch"))
    current = events.join(latest, ["image_id", "event_batch"])
    return current.filter(F.col("valid")).select("image_id", "variant", "opaque", "summary")


def read_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).drop("batch")

