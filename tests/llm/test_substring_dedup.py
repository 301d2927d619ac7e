import random

from glyphmill.llm import substring_dedup as dedup


def brute(rows, window):
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            if doc_id is not None:
                key = tuple(words[i : i + window])
                first[key] = min(doc_id, first.get(key, doc_id))
    out = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = {i + k for i in range(len(words) - window + 1) if doc_id is not None and first[tuple(words[i : i + window])] < doc_id for k in range(window)}
        out.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    chance = random.Random(5)
    words = [f"w{i}é" for i in range(300)]
    passages = [" ".join(chance.choices(words, k=n)) for n in (5, 9, 10, 11, 30, 200)]
    rows = [(i, "\t".join(chance.choice(passages) if chance.random() < 0.5 else " ".join(chance.choices(words, k=chance.randint(0, 25))) for _ in range(chance.randint(0, 6)))) for i in range(120)]
    rows += [(None, passages[4]), (None, passages[5]), (7, passages[5]), (7, passages[5]), (7, passages[4]), (500, None), (501, ""), (502, " \n"), (503, "w " * 40), (504, "w " * 12)]
    documents = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(5)
    for window in (10, 3):
        got = [(r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in dedup.without_repeats(documents, window).collect()]
        assert sorted(got, key=str) == brute(rows, window)


def test_a_full_sketch_loses_nothing(spark):
    rows = [(i, " ".join(f"{i % 40}-{k}" for k in range(60))) for i in range(80)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in dedup.repeated_windows(documents, 50, bits=3).collect()} == set(range(40, 80))


def test_no_documents(spark):
    assert dedup.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
