"""Lanczos resampling: identity at 32 x 32, constants stay constant, and a NumPy statement of the rule."""

import math

import numpy as np
from pyspark.sql import functions as F

from glyphmill.operators import mask, resize
from glyphmill.plans import builds


def weights(length, size=32):
    s = length / size
    scale = max(1.0, s)
    out = np.zeros((size, length))
    for i in range(size):
        for j in range(length):
            t = (j + 0.5 - (i + 0.5) * s) / scale
            if abs(t) < 3:
                sinc = 1.0 if t == 0 else math.sin(math.pi * t) / (math.pi * t)
                sinc3 = 1.0 if t == 0 else math.sin(math.pi * t / 3) / (math.pi * t / 3)
                out[i, j] = sinc * sinc3
        out[i] /= out[i].sum()
    return out


def numpy_resize(a):
    h, w = a.shape
    across = np.clip(np.floor(a @ weights(w).T + 0.5), 0, 255)
    return np.clip(np.floor(weights(h) @ across + 0.5), 0, 255)


def decoded_row(name, a):
    rgba = np.full((*a.shape, 4), 50, np.uint8)
    rgba[..., 3] = a
    return name, a.shape[1], a.shape[0], rgba.tobytes()


def test_resize_rules(spark):
    rng = np.random.default_rng(3)
    edge = np.zeros((64, 64), dtype=int)
    edge[:, 20:] = 255
    cases = {
        "same": rng.integers(0, 256, size=(32, 32)),
        "c16": np.full((16, 16), 77),
        "c64": np.full((64, 64), 200),
        "c64x16": np.full((16, 64), 9),
        "edge": edge,
        "noise": rng.integers(0, 256, size=(24, 40)),
    }
    rows = [decoded_row(name, a) for name, a in cases.items()]
    decoded = spark.createDataFrame(rows, "image_id string, width int, height int, rgba binary")
    df = builds.cursor_grid(decoded).cache()
    got = {}
    for r in df.collect():
        assert (r["width"], r["height"]) == (32, 32)
        got.setdefault(r["image_id"], np.zeros((32, 32), dtype=int))[r["y"], r["x"]] = r["alpha"]
    assert np.array_equal(got["same"], cases["same"])
    assert np.all(got["c16"] == 77) and np.all(got["c64"] == 200) and np.all(got["c64x16"] == 9)
    for name in ("edge", "noise"):
        assert np.max(np.abs(got[name] - numpy_resize(cases[name]))) <= 1

    columns = ["image_id", "width", "height", "free", "strong", "outside", "enclosed", "faint", "outline", "opaque"]
    from_rows = mask.image_masks(df.withColumn("icon_set", F.lit(None).cast("string")))
    assert sorted(builds.cursor_masks(decoded).select(columns).collect()) == sorted(from_rows.select(columns).collect())
    assert "Exchange" not in builds.cursor_masks(decoded)._jdf.queryExecution().executedPlan().toString()
    for r in resize.alpha_to_rgba(resize.cursor_images(decoded)).collect():
        pixels = np.frombuffer(r["rgba"], np.uint8).reshape(32, 32, 4)
        assert np.array_equal(pixels[..., 3], got[r["image_id"]]) and not pixels[..., :3].any()
