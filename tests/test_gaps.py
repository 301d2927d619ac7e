"""Closing leaky outlines, against a search that moves the brush pixel by pixel."""

import os
import tracemalloc

import numpy as np
import pytest

from glyphmill.operators import gaps, regions

SIZE = gaps.SIZE


def packed(free):
    return (free.astype(np.uint64) << np.arange(SIZE, dtype=np.uint64)).sum(-1, dtype=np.uint64)


def unpacked(words):
    return (words[..., None] >> np.arange(SIZE, dtype=np.uint64) & np.uint64(1)).astype(bool)


def reach(start, allowed):
    seen, queue = set(start), list(start)
    while queue:
        x, y = queue.pop()
        for step in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
            if step in allowed and step not in seen:
                seen.add(step)
                queue.append(step)
    return seen


def searched(free, b):
    """The enclosed pixels (x, y) for a brush of b x b, by plain search."""
    background = {(x, y) for y in range(SIZE) for x in range(SIZE) if free[y, x]}
    drawn = {(x, y) for y in range(SIZE) for x in range(SIZE)} - background
    square = lambda x, y: {(x + i, y + j) for i in range(b) for j in range(b)}
    places = {(x, y) for x in range(-b, SIZE + 1) for y in range(-b, SIZE + 1) if not square(x, y) & drawn}
    left = background - {p for at in reach({(-b, -b)}, places) for p in square(*at)}
    found = set()
    for x, y in left:
        if (x, y) not in found and square(x, y) <= left:
            found |= reach({(x, y)}, left)
    return found


def drawings():
    """Boxes with a gap of 1 to 5 pixels, also next to the border, and rough noise."""
    chance = np.random.default_rng(3)
    for gap in range(1, 6):
        for left, top in ((4, 5), (0, 0), (11, 0)):
            free = np.ones((SIZE, SIZE), bool)
            free[top : top + 20, left : left + 20] = False
            free[top + 1 : top + 19, left + 1 : left + 19] = True
            free[top + 6 : top + 6 + gap, left + 19] = True
            yield free
    for share in (0.01, 0.03, 0.1, 0.4):
        for _ in range(3):
            yield chance.random((SIZE, SIZE)) >= share


def test_enclosed_pixels_equal_a_search():
    frees = np.array(list(drawings()))
    for b in (1, 2, 3, 5, 9):
        got = unpacked(gaps.enclosed_by(packed(frees), b))
        for free, enclosed in zip(frees, got):
            assert {(int(x), int(y)) for y, x in np.argwhere(enclosed)} == searched(free, b)


def test_a_brush_of_one_pixel_is_the_border_fill():
    for free in drawings():
        words = packed(free)
        holes = sum(size for _, _, size, border in regions.label_regions(words.tolist(), SIZE, SIZE) if not border)
        assert unpacked(gaps.enclosed_by(words[None], 1)).sum() == holes


@pytest.mark.parametrize("turn", [np.fliplr, np.flipud, np.transpose])
def test_flips_keep_gap_and_filled(turn):
    frees = list(drawings())
    gap, enclosed = gaps.closed_gaps(packed(np.array(frees)))
    turned, moved = gaps.closed_gaps(packed(np.array([turn(f) for f in frees])))
    assert gap.tolist() == turned.tolist() and set(gap[:15]) == {1, 2, 3, 4, 5}
    assert np.bitwise_count(enclosed).sum(1).tolist() == np.bitwise_count(moved).sum(1).tolist()


def test_memory_does_not_grow_with_the_batch():
    # Made-up drawings for the test: two strokes on every other of 10,000 grids.
    free = np.full((10_000, SIZE), (1 << SIZE) - 1, np.uint64)
    free[::2, [10, 20]] ^= np.uint64(0xFFF00)
    tracemalloc.start()
    gap, enclosed = gaps.closed_gaps(free)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50_000_000
    few = gaps.closed_gaps(free[:2])
    assert np.array_equal(gap, np.tile(few[0], 5000)) and np.array_equal(enclosed, np.tile(few[1], (5000, 1)))
