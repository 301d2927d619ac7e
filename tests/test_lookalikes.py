"""Lookalike drawings, against a comparison of all pairs."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from glyphmill.operators import lookalikes, mask
from glyphmill.plans import library

SIZE = lookalikes.SIZE


def likeness_of_all(colours):
    """Likeness of every two drawings; 0 is transparent, 1 white, 2 black."""
    flat = colours.reshape(len(colours), -1)
    same = np.array([((flat == a) & (a > 0)).sum(1) for a in flat])
    either = np.array([((flat > 0) | (a > 0)).sum(1) for a in flat])
    found = same / either
    np.fill_diagonal(found, -1)
    return found


def check(rows, names, colours, least=0.8):
    """Nearly all images with a lookalike are found, and none gets a partner much less like than its likest."""
    alike = likeness_of_all(colours)
    place = {name: i for i, name in enumerate(names)}
    want = {names[i] for i in np.flatnonzero(alike.max(1) >= least)}
    got = {(r.source, r.image_id): r for r in rows}
    assert len(got) == len(rows) and got.keys() <= want and len(got) >= 0.95 * len(want)
    for name, r in got.items():
        own, other = place[name], place[r.like_source, r.like_id]
        assert own != other and r.likeness == alike[own, other] >= max(least, 0.975 * alike[own].max())


def words(pixels):
    return (pixels.astype(np.int64) << np.arange(SIZE)).sum(-1).tolist()


@pytest.fixture()
def small_batches(spark):
    """Batches so small that a comparison spans several."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, 5)
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("part", [7, 2000])
def test_lookalikes_of_retouched_drawings(spark, small_batches, part):
    """Boxes with a black edge, made up for the test, each retouched to several degrees; some exact copies."""
    chance = np.random.default_rng(1)
    drawn = []
    for _ in range(25):
        (x, y), (w, h) = chance.integers(0, 12, 2), chance.integers(4, 20, 2)
        box = np.zeros((SIZE, SIZE), np.int64)
        box[y : y + h, x : x + w] = 2
        box[y + 1 : y + h - 1, x + 1 : x + w - 1] = 1
        for share in (0, 0, 0.002, 0.01, 0.03, 0.1, 0.3):
            drawn.append(np.where(chance.random(box.shape) < share, chance.integers(0, 3, box.shape), box))
    colours = np.array(drawn)
    names = [("grid" if i % 3 else "file", f"{i}") for i in range(len(colours))]
    rows = [(*n, c.tobytes().hex(), words(c == 0), words(c == 2)) for n, c in zip(names, colours)]
    images = spark.createDataFrame(rows, "source string, image_id string, drawing string, outside array<bigint>, strong array<bigint>")
    images = images.withColumn("drawing", F.sha2("drawing", 256))
    drawings = images.select("drawing", "outside", "strong").dropDuplicates(["drawing"])
    compared = lookalikes.comparisons(lookalikes.buckets(drawings), part)
    likest = lookalikes.likest_drawings(drawings, compared, 0.8)
    check(lookalikes.name_lookalikes(images.select("source", "image_id", "drawing"), likest).collect(), names, colours)


def test_lookalikes_across_all_feeds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    names, colours = [], []
    images = library.feeds(spark, folder)[0]
    masks = mask.word_masks(images.withColumn("image_id", F.concat_ws("|", "source", "image_id")))
    for r in masks.where("opaque > 0").collect():
        outside, strong = (np.array(w)[:, None] >> np.arange(SIZE) & 1 for w in (r.outside, r.strong))
        names.append(tuple(r.image_id.split("|", 1)))
        colours.append(np.where(outside, 0, 1 + strong))
    check(library.find_lookalike_drawings(spark, folder).collect(), names, np.array(colours))
