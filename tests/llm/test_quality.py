import itertools
import random
import re

import numpy as np

from glyphmill.llm import crf, quality

PLAIN = "The river runs past the old mill and turns slowly to the west before it meets the sea."


def made_up(chance, good):
    words = re.findall(r"\w+", PLAIN)
    lines = []
    for _ in range(chance.randint(3, 8)):
        own = chance.sample(words, 12)
        lines.append(" ".join(own).capitalize() + "." if good else " | ".join(own).upper() + " $$$")
    return "\n".join(lines)


def test_viterbi_finds_the_best_labelling():
    chance = np.random.default_rng(1)
    for n in (0, 1, 2, 7):
        model, x = crf.Crf(chance.normal(size=3), chance.normal(size=(2, 2))), chance.normal(size=(n, 3))

        def total(labels):
            return sum(x[i] @ model.weights * v for i, v in enumerate(labels)) + sum(model.moves[a, b] for a, b in itertools.pairwise(labels))

        best = max(itertools.product((0, 1), repeat=n), key=total)
        assert model.decode(x).tolist() == list(best)


def counts(text):
    """The counts of a text, word by word and window by window."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(line in lines[:i] for i, line in enumerate(lines)), len(again)


def test_counts_and_verdicts(spark):
    chance = random.Random(2)
    rows = [(i, made_up(chance, i % 3 > 0), i % 3 > 0) for i in range(300)]
    odd = [None, "", " \n\t", "a b \x1c c\x85d", PLAIN, (PLAIN + "\n") * 3, "é" * 70_000, "x " * 30, "one\r\n\none\n one\none"]
    rows += [(1000 + i, t, None) for i, t in enumerate(odd)] + [(None, PLAIN, None), (5, PLAIN, None)]
    documents = spark.createDataFrame([(i, t, 0) for i, t, _ in rows], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, int(q)) for i, _, q in rows if q is not None and i % 2] + [(7, None), (None, 1)], "doc_id long, quality int")
    got = quality.score(documents, quality.train(documents, labels)).collect()
    assert sorted((str(r.doc_id), *r[1:6]) for r in got) == sorted((str(i), *counts(t)) for i, t, _ in rows)
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) and not (r.base_failed and r.kept) for r in got)
    truth = {i: q for i, _, q in rows if q is not None}
    assert np.mean([r.kept == truth[r.doc_id] for r in got if r.doc_id in truth and r.doc_id % 2 == 0 and r.doc_id < 300]) > 0.95


def test_no_documents_and_no_labels(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score(documents, quality.train(documents, labels)).count() == 0
