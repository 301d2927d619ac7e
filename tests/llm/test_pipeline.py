import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    # made-up documents: toxic ones, copies, a test passage, shared lines
    chance = random.Random(11)
    words = [f"word{i}" for i in range(800)]
    passage, shared = " ".join(chance.choices(words, k=30)), [" ".join(chance.choices(words, k=8)) for _ in range(4)]
    rows = []
    for i in range(300):
        lines = [" ".join(chance.choices(words, k=20)) for _ in range(4)]
        rows.append((i, "\n".join(lines), int(i % 4 == 0)))
        if i % 4 == 0:
            rows[-1] = (i, rows[-1][1] + " blockhead nitwit", 1)
    rows += [(1000, "\n".join([*shared, "first own line"]), None), (1001, "\n".join(["second own line", *shared]), None)]
    rows += [(1002, rows[1][1].replace("\n", " "), None), (1003, " ".join(chance.choices(words, k=20)) + " " + passage, None), (1004, None, None), (1005, "", None)]
    spark.createDataFrame([(i, t, "en", "own", len(t or "")) for i, t, _ in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, t) for i, _, t in rows if t is not None], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        docs = corpus_pipeline.stored(out, name)
        kept.append({r.doc_id: r.text for r in docs.collect()})
    clean = {i for i, _, toxic in rows if not toxic}
    assert set(kept[0]) == set(kept[1]) == clean
    assert kept[1][1001] == "second own line" and kept[1][1000] == rows[300][1]
    assert set(kept[2]) == clean - {1002} and set(kept[3]) == clean - {1002, 1003}
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == clean - {1002, 1003}
