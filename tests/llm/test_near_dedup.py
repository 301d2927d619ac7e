import random
import re

import numpy as np

from glyphmill.llm import near_dedup
from glyphmill.llm.components import components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    """doc_id -> (size, smallest id reachable over links of similarity 0.75)."""
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    pairs = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            low = min(component[i], component[j])
            changed |= component[i] != component[j]
            component[i] = component[j] = low
    return {i: (len(s), component[i]) for i, s in sets.items()}


def test_equals_brute_force(spark):
    chance = random.Random(9)
    words = [f"w{i}" for i in range(2000)]
    texts = []
    for _ in range(6):
        base = chance.choices(words, k=chance.choice([30, 120, 150]))
        for _ in range(40):  # copies with a few replaced words, some too many for a link
            copy = list(base)
            for k in chance.sample(range(len(base)), chance.randint(0, len(base) // 25)):
                copy[k] = chance.choice(words)
            texts.append(" ".join(copy))
    chain = chance.choices(words, k=100)  # each similar to the next, the ends to each other not
    texts += [" ".join(chain[5 * k :] + chance.choices(words, k=5 * k)) for k in range(8)] + [" ".join(chain[3 * k : 3 * k + 60]) for k in range(9)]
    texts += [None, "", " \n", "a b c", "A  b\tC", "a b", "Éa b c d e f", "éa b c d e f", "x " * 30_000, "x x x x x"] + [" ".join(chance.choices(words, k=90)) for _ in range(60)]
    chance.shuffle(texts)
    rows = list(enumerate(texts))
    documents = spark.createDataFrame([(i, t, "own", b"") for i, t in rows], "doc_id long, text string, class string, bucket binary")
    got = near_dedup.groups(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_repeated_and_missing_ids(spark):
    text = "one two three four five six seven"
    documents = spark.createDataFrame([(3, text), (3, text), (3, "other words"), (5, text), (None, text), (None, None)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.component_id, r.kept) for r in near_dedup.groups(documents).collect())
    assert got == [("3", 3, True)] * 3 + [("5", 3, False)] + [("None", None, True)] * 2
    left = near_dedup.without_copies(documents.withColumn("_id", documents["doc_id"]))
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(3, text, 3), (3, "other words", 3), (None, None, None)], key=str)
    assert near_dedup.groups(documents.limit(0)).count() == 0


def test_estimates_are_near_the_similarity():
    chance = np.random.default_rng(2)
    pool = chance.integers(0, 1 << 63, 3000).astype(np.uint64)
    pairs = [(pool[:1000], pool[k : k + size]) for k, size in ((0, 1000), (100, 1000), (250, 900), (500, 1000), (990, 2000))]
    a, b = near_dedup.registers([p[0] for p in pairs]), near_dedup.registers([p[1] for p in pairs])
    sizes = np.array([[len(p[0]), len(p[1])] for p in pairs])
    truth = [len(set(p) & set(q)) / len(set(p) | set(q)) for p, q in pairs]
    assert np.abs(near_dedup.estimates(a, b, sizes[:, 0], sizes[:, 1]) - truth).max() < 0.15


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(50, k) for k in range(1, 40)] + [(7, 7)]
    got = {r.node: r.label for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 131)}, **{k: 1 for k in (50, *range(1, 40))}}


def test_blocks_find_every_link_outside_the_main_component(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 7)
    chance = np.random.default_rng(4)
    pool = chance.integers(0, 1 << 63, 400).astype(np.uint64)
    kept = [np.sort(chance.choice(pool, 300 + 4 * (k % 24), replace=False)) for k in range(48)]
    names, sketch = [bytes([k]) for k in range(48)], near_dedup.registers(kept)
    label = [names[0] if k < 20 else names[k] for k in range(48)]  # the first 20 are one component
    sets = spark.createDataFrame([(n, r.tobytes(), s.tobytes()) for n, r, s in zip(names, sketch, kept)], "class binary, registers binary, shingles binary")
    waiting = spark.createDataFrame([(names[0], n, lab, float(len(s)), len(s)) for n, lab, s in zip(names, label, kept)], "main binary, class binary, label binary, size double, shared long")
    got = [frozenset((bytes(r.a), bytes(r.b))) for r in near_dedup.compared(waiting, sets, 75).collect()]
    both = [(i, j, len(np.intersect1d(kept[i], kept[j]))) for i in range(48) for j in range(i) if label[i] != label[j]]
    truth = {frozenset((names[i], names[j])) for i, j, n in both if 100 * n >= 75 * (len(kept[i]) + len(kept[j]) - n)}
    assert 0 < len(truth) < len(both) and set(got) == truth and len(got) == len(truth)


def test_only_texts_with_copies_are_shuffled(spark):
    text = " ".join(f"w{i}" for i in range(30))
    documents = spark.createDataFrame([(1, text), (2, text), (3, text + " more"), (4, "another text"), (5, None)], "doc_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = near_dedup.without_copies(documents)
        assert {r.doc_id for r in kept.collect()} == {1, 4, 5}
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
