import random

from glyphmill.llm import decontaminate


def test_finds_passages_with_replaced_words(spark):
    chance = random.Random(6)
    words = [f"wörd{i}" for i in range(500)]
    items = [chance.choices(words, k=n) for n in (14, 20, 40, 200)]

    def around(passage):
        return " ".join(chance.choices(words, k=30)) + " «" + ", ".join(passage).upper() + "» " + " ".join(chance.choices(words, k=30))

    def replaced(passage, every):
        return [f"other{i}" if i % every == every - 1 else word for i, word in enumerate(passage)]

    leaked = [(i, around(item), i) for i, item in enumerate(items)]
    leaked += [(10 + i, around(replaced(item, 9)), i) for i, item in enumerate(items) if i]
    leaked += [(20, " ".join(items[3][50:75]), 3), (21, " ".join(items[0]), 0), (21, " ".join(items[0]), 0), (None, " ".join(items[1]), 1)]
    clean = [(50 + i, around(items[2][:7]), None) for i in range(20)] + [(90, None, None), (91, "", None), (92, "short text", None)]
    documents = spark.createDataFrame([(i, t, 0) for i, t, _ in leaked + clean], "doc_id long, text string, item long")
    benchmark = spark.createDataFrame([(i, " ".join(t), 1) for i, t in enumerate(items)] + [(7, None, 1), (8, "", 1), (9, "too short", 1), (3, " ".join(items[3]), 1)], "item_id long, text string, words long")
    for most in (1_000_000, 100):
        got = decontaminate.leaks(documents, benchmark, most_seeds=most).collect()
        assert sorted((str(r.doc_id), r.item_id) for r in got) == sorted({(str(i), item) for i, _, item in leaked})
    kept = decontaminate.without_leaks(documents, benchmark).collect()
    assert sorted(r.doc_id for r in kept) == [i for i, _, _ in clean]


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.without_leaks(documents, benchmark).count() == 1
    assert decontaminate.leaks(documents.limit(0), benchmark).count() == 0


def test_short_items_are_found_too(spark):
    words = [f"w{i}" for i in range(100)]
    items = {1: words[:11], 2: words[20:35], 3: words[40:46], 4: words[50:53]}
    two_replaced = [*words[20:25], "x", *words[26:30], "y", *words[31:35]]
    texts = {1: words[:11], 2: two_replaced, 3: words[40:46], 4: words[50:53], 5: words[40:45], 6: words[:6]}
    documents = spark.createDataFrame([(i, " ".join(["before", *t, "after"]), i) for i, t in texts.items()], "doc_id long, text string, _id long")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(documents, benchmark).collect()} == {(1, 1), (2, 2), (3, 3)}
    assert {r["_id"] for r in decontaminate.without_leaks(documents, benchmark).collect()} == {4, 5, 6}


def test_a_hit_in_a_long_text_takes_only_the_words_beneath_the_item(spark):
    item = [f"w{i}" for i in range(30)]
    # Made up for the test: one passage again and again, and its end at the start of the text.
    documents = spark.createDataFrame([(1, " ".join(item[15:] + item * 600)), (2, " ".join(item[12:])), (3, " ".join(item[:18]))], "doc_id long, text string")
    found = decontaminate.leaks(documents, spark.createDataFrame([(5, " ".join(item))], "item_id long, text string"), least=12)
    assert {(r.doc_id, r.overlap) for r in found.collect()} == {(1, 30), (2, 18), (3, 18)}
    assert "slice(words" in found._jdf.queryExecution().optimizedPlan().toString()


def test_texts_are_not_shuffled_to_drop_leaks(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    documents = spark.createDataFrame([(1, passage), (2, "another text"), (None, passage), (3, None)], "doc_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = decontaminate.without_leaks(documents, spark.createDataFrame([(5, passage)], "item_id long, text string"))
        assert {r.doc_id for r in kept.collect()} == {2, 3}
        assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
