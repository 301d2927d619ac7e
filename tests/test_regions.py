"""Connected transparent regions against a plain breadth-first search."""

from collections import deque

from hypothesis import given, settings
from hypothesis import strategies as st

from glyphmill.functions.bits import WORD_BITS
from glyphmill.operators import mask, regions, validate
from rasters import CASES, hand_grid


def pack(grid):
    height, width = len(grid), len(grid[0])
    wpr = (width + WORD_BITS - 1) // WORD_BITS
    words = [0] * (height * wpr)
    for y in range(height):
        for x in range(width):
            if grid[y][x] == 0:
                words[y * wpr + x // WORD_BITS] |= 1 << (x % WORD_BITS)
    return words


def brute_regions(grid):
    height, width = len(grid), len(grid[0])
    seen = set()
    out = []
    for y in range(height):
        for x in range(width):
            if grid[y][x] != 0 or (x, y) in seen:
                continue
            queue = deque([(x, y)])
            seen.add((x, y))
            size, border = 0, False
            while queue:
                cx, cy = queue.popleft()
                size += 1
                border = border or cx in (0, width - 1) or cy in (0, height - 1)
                for nx, ny in ((cx + 1, cy), (cx - 1, cy), (cx, cy + 1), (cx, cy - 1)):
                    if 0 <= nx < width and 0 <= ny < height and grid[ny][nx] == 0 and (nx, ny) not in seen:
                        seen.add((nx, ny))
                        queue.append((nx, ny))
            out.append((y, x, size, border))
    return sorted(out)


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 70).flatmap(
        lambda w: st.lists(st.lists(st.sampled_from([0, 0, 0, 1, 200]), min_size=w, max_size=w), min_size=1, max_size=12)
    )
)
def test_labels_match_breadth_first_search(grid):
    width, height = len(grid[0]), len(grid)
    assert sorted(regions.label_regions(pack(grid), width, height)) == brute_regions(grid)


def test_regions_job_on_hand_cases(spark):
    masks = mask.image_masks(validate.usable_grid(hand_grid(spark)))
    rows = regions.transparent_regions(masks).collect()
    by_image = {}
    for r in rows:
        by_image.setdefault(r["image_id"], []).append(r)
    for name, (_expr, outside, enclosed, _black, _opaque) in CASES.items():
        found = by_image.get(name, [])
        assert sum(r["pixels"] for r in found if r["border"]) == outside, name
        assert sum(r["pixels"] for r in found if not r["border"]) == enclosed, name
    assert sorted((r["region_y"], r["region_x"]) for r in by_image["nested"] if not r["border"]) == [(9, 9), (13, 13)]
