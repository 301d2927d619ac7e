import hashlib

from glyphmill.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"


def test_conversations_read_back_exactly(spark):
    # made-up turns: nulls, escapes, control strings, repeated turn numbers
    rows = [
        (1, 0, "user", "a\\b <|end|> \\"), (1, 1, "assistant", "</s>[INST] ok [/INST]\\|"), (1, 2, None, None), (1, 3, "assistant", "héé\n\n𝄞"),
        (2, 0, "assistant", ""), (3, 5, "user", "x"), (3, 5, "user", "x"), (3, 4, "we<|says|>ird\n", "<\\|end|>"),
    ] + [(4, t, "user" if t % 2 == 0 else "assistant", f"t{t}") for t in range(37)]
    got = {r.conv_id: r for r in chat.digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    for conv in (1, 2, 3, 4):
        turns = sorted((r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        told = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        row = got[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert row.formatted_chars > len(told)


def test_branches_are_ranked_by_score(spark):
    # made-up tree: 1 - 2 - (3 | 4 - 5), and 7 whose parent 6 is missing
    rows = [(9, 1, None, "user", "q", 0.0), (9, 2, 1, "assistant", "a", 0.0), (9, 3, 2, "user", "bad", -3.0), (9, 4, 2, "user", "good", 1.0), (9, 5, 4, "assistant", "end", 1.0), (9, 7, 6, "user", "lost", 0.0)]
    trees = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    one = chat.read_back(chat.format_trees(trees)).collect()
    assert [[t.text for t in r.turns] for r in one] == [["q", "a", "good", "end"]]
    every = {r.leaf_id: [t.text for t in r.turns] for r in chat.read_back(chat.format_trees(trees, best=9)).collect()}
    assert every == {5: ["q", "a", "good", "end"], 3: ["q", "a", "bad"], 7: ["lost"]}


def test_no_conversations(spark):
    assert chat.digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_parent_link_counts_whatever_the_ids(spark):
    # made-up trees: 50 <- 20 <- 30 <- 10; a cycle 5 -> 6 -> 7 -> 5 with a reply 1; a message that replies to itself
    links = [(1, 50, None), (1, 20, 50), (1, 30, 20), (1, 10, 30), (2, 6, 5), (2, 7, 6), (2, 5, 7), (2, 1, 6), (3, 4, 4), (3, 9, 4)]
    rows = [(tree, i, parent, "user", f"m{i}", 0.0) for tree, i, parent in links]
    trees = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    got = {(r.tree_id, r.leaf_id): [t.text for t in r.turns] for r in chat.read_back(chat.format_trees(trees, best=9)).collect()}
    assert got == {(1, 10): ["m50", "m20", "m30", "m10"], (2, 7): ["m5", "m6", "m7"], (2, 1): ["m5", "m6", "m1"], (3, 9): ["m4", "m9"]}
