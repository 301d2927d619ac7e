import random
import zlib

from glyphmill.llm import toxicity

# made-up texts: a few insults among neutral words
INSULTS = ["blockhead", "numbskull", "nitwit"]
NEUTRAL = "river stone morning window garden letter station bridge paper silver winter market".split()


def test_held_out_texts_are_told_apart(spark):
    chance = random.Random(4)
    rows = []
    for i in range(800):
        words = chance.choices(NEUTRAL, k=chance.randint(5, 60))
        if i % 5 == 0:
            words[chance.randrange(len(words))] = chance.choice(INSULTS)
        rows.append((i, " ".join(words), i))
    odd = [(900, None, 0), (901, "", 0), (None, "a nitwit " * 20_000, 0), (902, "Blockhead", 0), (902, "Blockhead", 0)]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, score long")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _, _ in rows] + [(900, 1), (3, None)], "doc_id long, toxic int")
    got = toxicity.score(documents, toxicity.train(documents, labels)).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    unseen = [r for r in got if r.held_out and r.doc_id < 800]
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in unseen) > 0.98 * len(unseen)
    by_id = {r.doc_id: r.predicted for r in got}
    assert (by_id[900], by_id[901], by_id[902], by_id[None]) == (0, 0, 1, 1)


def test_no_documents_and_no_labels(spark):
    documents = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(documents, labels)
    assert [r.predicted for r in toxicity.score(documents, model).collect()] == [0]
    assert toxicity.score(documents.limit(0), model).count() == 0
