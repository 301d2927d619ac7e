"""Byte layouts of mask rows, bitmaps, .cur/.ico containers and previews."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from glyphmill.functions import png
from glyphmill.operators import encode, mask, validate
from rasters import VARIANTS_SQL, hand_grid

CUR_HEADER = "000002000100" "20200000" "0C000200" "A80C0000" "16000000"
ICO_HEADER = "000001000100" "20200000" "01001800" "A80C0000" "16000000"
DIB_HEADER = "28000000" "20000000" "40000000" "0100" "1800" "00000000" "800C0000" + "00" * 16


@pytest.fixture(scope="module")
def assets(spark):
    grid = hand_grid(spark).filter(F.col("image_id").isin("blank", "full", "dot", "wall", "ring"))
    masks = mask.image_masks(validate.usable_grid(grid))
    variants = spark.sql(VARIANTS_SQL)
    containers = encode.encode_containers(encode.encode_bitmaps(masks, variants)).collect()
    previews = encode.render_previews(masks, variants).collect()
    rows = encode.pack_mask_rows(masks, variants).collect()
    return (
        {(r["image_id"], r["variant"], r["format"]): bytes(r["content"]) for r in containers},
        {(r["image_id"], r["variant"]): bytes(r["content"]) for r in previews},
        rows,
    )


def test_headers_and_sizes(assets):
    containers, _, _ = assets
    for (image, variant, fmt), content in containers.items():
        assert len(content) == 3262
        assert content[:22].hex().upper() == (CUR_HEADER if fmt == "cur" else ICO_HEADER)
        assert content[22:62].hex().upper() == DIB_HEADER
    cur = containers[("ring", "white-outline", "cur")]
    ico = containers[("ring", "white-outline", "ico")]
    assert [i for i in range(3262) if cur[i] != ico[i]] == [2, 10, 12]


def test_planes_and_masks(assets):
    containers, _, _ = assets
    colour = slice(62, 3134)
    masks = slice(3134, 3262)
    blank = containers[("blank", "white-outline", "cur")]
    assert set(blank[colour]) == {0} and set(blank[masks]) == {0xFF}
    full = containers[("full", "white-outline", "cur")]
    assert set(full[colour]) == {0} and set(full[masks]) == {0}
    assert set(containers[("full", "white-solid", "cur")][colour]) == {0xFF}
    dot = containers[("dot", "white-outline", "cur")]
    whites = [i for i in range(62, 3134) if dot[i]]
    assert whites == [3038, 3039, 3040]
    assert dot[masks].hex().upper() == "FFFFFFFF" * 31 + "7FFFFFFF"
    wall = containers[("wall", "white-outline", "cur")]
    assert set(wall[colour]) == {0}
    assert wall[masks].hex().upper() == "FFFF7FFF" * 32


def test_mask_rows(assets):
    _, _, rows = assets
    dot = {(r["variant"], r["y"]): r["bits"] for r in rows if r["image_id"] == "dot"}
    assert dot[("white-outline", 0)] == 0x7FFFFFFF and dot[("white-solid", 0)] == 0x7FFFFFFF
    assert dot[("white-outline", 5)] == 0xFFFFFFFF
    full = [r["bits"] for r in rows if r["image_id"] == "full"]
    assert len(full) == 64 and set(full) == {0}


def test_previews_decode_to_classes(assets):
    _, previews, _ = assets
    w, h, buf = png.decode(previews[("ring", "white-outline")])
    img = np.frombuffer(buf, dtype=np.uint8).reshape(h, w, 4)
    assert (w, h) == (32, 32)
    assert tuple(img[0, 0]) == (0, 0, 0, 0)
    assert tuple(img[8, 8]) == (0, 0, 0, 255)
    assert tuple(img[15, 15]) == (255, 255, 255, 255)
    _, _, solid = png.decode(previews[("ring", "white-solid")])
    assert tuple(np.frombuffer(solid, dtype=np.uint8).reshape(32, 32, 4)[8, 8]) == (255, 255, 255, 255)


def test_bitmaps_are_painted_by_rows_of_pixels(spark):
    masks = mask.image_masks(hand_grid(spark))
    plan = encode.encode_bitmaps(masks, spark.sql(VARIANTS_SQL))._jdf.queryExecution().analyzed().toString()
    painting = plan.splitlines()[0]
    assert painting.count("transform(") == 2 and "aggregate(" not in painting
