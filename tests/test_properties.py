"""Laws of the outside fill: symmetry under flips and transposition, and outside implies alpha 0."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from glyphmill.operators import mask, validate

grids = st.integers(2, 9).flatmap(
    lambda w: st.lists(st.lists(st.sampled_from([0, 0, 1, 96]), min_size=w, max_size=w), min_size=2, max_size=9)
)


def rows(name, grid):
    h, w = len(grid), len(grid[0])
    return [Row(image_id=name, icon_set="p", width=w, height=h, x=x, y=y, alpha=grid[y][x]) for y in range(h) for x in range(w)]


@settings(max_examples=15, deadline=None)
@given(st.lists(grids, min_size=1, max_size=4))
def test_fill_commutes_with_flips_and_transposition(spark, samples):
    data = []
    transforms = {
        "id": lambda g: g,
        "flip_x": lambda g: [list(reversed(r)) for r in g],
        "flip_y": lambda g: list(reversed(g)),
        "transpose": lambda g: [list(c) for c in zip(*g)],
    }
    for i, g in enumerate(samples):
        for name, fn in transforms.items():
            data += rows(f"{i}-{name}", fn(g))
    df = spark.createDataFrame(data, "image_id string, icon_set string, width int, height int, x int, y int, alpha smallint")
    masked = mask.outside_mask(validate.usable_grid(df)).collect()
    outside = {}
    for r in masked:
        assert not r["outside"] or r["alpha"] == 0
        outside.setdefault(r["image_id"], {})[(r["x"], r["y"])] = r["outside"]
    for i, g in enumerate(samples):
        h, w = len(g), len(g[0])
        base = outside[f"{i}-id"]
        for (x, y), value in base.items():
            assert outside[f"{i}-flip_x"][(w - 1 - x, y)] == value
            assert outside[f"{i}-flip_y"][(x, h - 1 - y)] == value
            assert outside[f"{i}-transpose"][(y, x)] == value
