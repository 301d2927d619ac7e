import random
import re

import numpy as np
import pytest

from glyphmill.llm import jaccard_join as join


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def brute(rows, percent=85):
    """(doc_id, size, smallest id reachable over links) of each row."""
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    pairs = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            low = min(component[i], component[j])
            changed |= component[i] != component[j]
            component[i] = component[j] = low
    return sorted((i, len(s), component[i]) for i, s in sets.items())


def made_up_texts():
    chance = random.Random(9)
    words = [f"w{i}" for i in range(2000)]
    texts = []
    for _ in range(6):
        base = chance.choices(words, k=chance.choice([30, 120, 150]))
        for _ in range(40):  # copies with a few replaced words, some too many for a link
            copy = list(base)
            for k in chance.sample(range(len(base)), chance.randint(0, len(base) // 30)):
                copy[k] = chance.choice(words)
            texts.append(" ".join(copy))
    chain = chance.choices(words, k=100)  # each similar to the next, the ends to each other not
    texts += [" ".join(chain[3 * k :] + chance.choices(words, k=3 * k)) for k in range(8)] + [" ".join(chain[2 * k : 2 * k + 60]) for k in range(9)]
    shared = " ".join(chance.choices(words, k=60))  # one passage in many texts that are not alike
    texts += [f"{shared} {' '.join(chance.choices(words, k=30))}" for _ in range(30)]
    texts += [None, "", " \n", "a b c", "A  b\tC", "a b", "Éa b c d e f", "éa b c d e f", "x " * 30_000, "x x x x"] + [" ".join(chance.choices(words, k=90)) for _ in range(60)]
    chance.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("turns", [0, 1, 2])
def test_equals_brute_force(spark, monkeypatch, turns):
    monkeypatch.setattr(join, "CENTRE_TURNS", turns)
    rows = made_up_texts()
    documents = spark.createDataFrame([(i, t, 5, b"") for i, t in rows], "doc_id long, text string, size int, shingles binary").repartition(5)
    assert sorted(map(tuple, join.joined(documents).collect())) == brute(rows)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(5, text), (5, text), (None, text), (3, text + " end"), (9, None), (9, "other words"), (None, None)]
    got = join.joined(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(5, 37, 3), (5, 37, 3), (None, 37, None), (3, 38, 3), (9, 0, 9), (9, 1, 9), (None, 0, None)], key=str)


def test_rough_sets_never_differ_more_than_sets():
    chance = np.random.default_rng(4)
    sets = [np.unique(chance.integers(0, 1 << 40, chance.integers(1, 3000), dtype=np.uint64) >> np.uint64(28) << np.uint64(20)) for _ in range(30)]
    bits = join.rough(sets)
    assert all(np.bitwise_count(a ^ b).sum() <= len(np.setxor1d(s, t)) for a, s in zip(bits, sets) for b, t in zip(bits, sets))


def test_no_documents(spark):
    assert join.joined(spark.createDataFrame([], "doc_id long, text string")).count() == 0
