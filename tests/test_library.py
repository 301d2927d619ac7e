"""The cursor library, background sheets, and builds from a folder of files."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from glyphmill.functions import png
from glyphmill.operators import mask, resize, sheets, validate
from glyphmill.plans import builds, grid, library
from glyphmill.sources import files, tables
from rasters import hand_grid


def files_below(root):
    return {os.path.relpath(os.path.join(d, n), root) for d, _, names in os.walk(root) for n in names}


def test_library_stores_each_distinct_file_once(spark, data_dir, scratch):
    folder, out = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "library")
    manifest = library.publish_cursor_library(spark, folder, out).collect()
    stored = {os.path.basename(p): os.path.join(out, "files", p) for p in files_below(f"{out}/files")}
    assert set(stored) == {r.digest for r in manifest}
    assert all(hashlib.sha256(open(p, "rb").read()).hexdigest() == name for name, p in stored.items())
    variants = tables.style_variants(spark, folder).count()
    per_image = {}
    for r in manifest:
        per_image.setdefault((r.source, r.image_id), set()).add((r.variant, r.format))
    assert all(len(kinds) == 3 * variants for kinds in per_image.values()) and len(manifest) == 3 * variants * len(per_image)
    built = builds.build_cursor_assets_quarantined(spark, folder).unionByName(builds.build_cursor_assets_from_rgba(spark, folder))
    want = {(r.image_id, r.variant, r.format, r.file_name, r.digest) for r in built.withColumn("digest", F.sha2("content", 256)).collect()}
    assert {tuple(r)[1:] for r in manifest if r.source != "grid"} == want
    valid = {r.image_id for r in validate.grid_report(tables.alpha_grid(spark, folder)).where("valid").collect()}
    assert {i for source, i in per_image if source == "grid"} == valid
    own = {(r.image_id, r.variant, r.format): r.digest for r in manifest if r.source == "grid"}
    for r in grid.encode_containers(spark, folder).withColumn("digest", F.sha2("content", 256)).collect():
        assert own[r.image_id, r.variant, r.format] == r.digest
    aside = spark.read.parquet(f"{out}/set_aside").collect()
    assert {r.source for r in aside} == {"file", "rgba", "grid"} and all(r.reason for r in aside)
    assert not {(r.source, r.image_id) for r in aside} & set(per_image)
    before = files_below(f"{out}/files")
    again = library.publish_cursor_library(spark, folder, out)
    assert files_below(f"{out}/files") == before and sorted(map(tuple, again.collect())) == sorted(map(tuple, manifest))


def test_alpha_planes_hold_the_delivered_alpha(spark):
    chance = np.random.default_rng(5)
    alpha = {f"{w}x{h}": chance.integers(0, 256, (h, w)) for w, h in [(32, 32), (70, 5), (1, 3), (63, 64)]}
    rows = [(i, None, a.shape[1], a.shape[0], x, y, int(a[y, x])) for i, a in alpha.items() for y in range(a.shape[0]) for x in range(a.shape[1])]
    delivered = spark.createDataFrame(rows + rows[:50], "image_id string, icon_set string, width int, height int, x int, y int, alpha smallint")
    got = resize.delivered_cursor_images(mask.checked_images(delivered, planes=True)).collect()
    assert {r.image_id: bytes(r.alpha) for r in got} == {i: resize.resized(a.astype(np.uint8)).tobytes() for i, a in alpha.items()}


def test_sheets_show_every_style_on_every_background(spark):
    variants = spark.createDataFrame([("b", True), ("a", False), ("c", None)], "variant string, silhouette boolean")
    backgrounds = [(1, 2, 3), (200, 100, 50)]
    pixels = hand_grid(spark)
    masks = mask.image_masks(pixels)
    painted = {}
    for r in mask.outside_mask(pixels, masks).collect():
        painted[r.image_id, r.y, r.x] = r
    for r in sheets.background_sheets(masks, variants, backgrounds).collect():
        width, height, data = png.decode(bytes(r.content))
        tile_w, tile_h = width // 2, height // 3
        assert (width, height) == (r.width, r.height)
        got = np.frombuffer(data, np.uint8).reshape(height, width, 4)
        for y in range(height):
            for x in range(width):
                pixel, silhouette = painted[r.image_id, y % tile_h, x % tile_w], [False, True, False][y // tile_h]
                inside = (0, 0, 0) if pixel.alpha >= 96 and not silhouette else (255, 255, 255)
                assert tuple(got[y, x]) == (*(backgrounds[x // tile_w] if pixel.outside else inside), 255)


@pytest.fixture()
def landing(scratch):
    """A folder of files, made up for the test, with hidden, foreign and broken ones among them."""
    good = png.encode_rgba(4, 4, bytes(range(64)))
    contents = {"a.png": good, ".hidden.png": good, "_set/.b/c é.png": good, "set/deep/er/x.png": good, "set/bad.png": b"no", "set/empty.png": b"", "set/A.PNG": good, "set/a.png.bak": good, "x.png/in.png": good}
    for name, content in contents.items():
        path = os.path.join(scratch, "landing", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        open(path, "wb").write(content)
    os.makedirs(os.path.join(scratch, "landing", "none"))
    return os.path.join(scratch, "landing"), contents


def test_folder_source_takes_hidden_names(spark, landing):
    root, contents = landing
    for given in (root, root + "/", "file:" + root):
        got = {r.image_id: bytes(r.content) for r in files.folder_images(spark, given).collect()}
        assert got == {name: content for name, content in contents.items() if name.endswith(".png")}
