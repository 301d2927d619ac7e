import math
import random
from collections import Counter

import pytest

from glyphmill.llm import lm_score


@pytest.mark.parametrize("order, block_bytes", [(1, 2000), (2, 2000), (3, 2000), (2, 1 << 20)])
def test_equals_brute_force(spark, monkeypatch, order, block_bytes):
    monkeypatch.setattr(lm_score, "BLOCK_BYTES", block_bytes)
    chance = random.Random(7)
    rows = [(i, " ".join(chance.choices("abcdefgh", k=chance.randint(0, 40)))) for i in range(100)]
    rows += [(3, rows[3][1]), (None, "a b c"), (200, None), (201, ""), (202, "never seen words")]
    texts = [tuple((t or "").split()) for _, t in rows]
    counts = Counter(t[i : i + n] for t in texts for n in range(1, order + 1) for i in range(len(t) - n + 1))
    total = sum(map(len, texts))

    def value(text, end):
        for n in range(min(order, end + 1), 1, -1):
            gram = text[end - n + 1 : end + 1]
            if counts[gram] >= 2:
                return math.log(counts[gram] / counts[gram[:-1]]) + (min(order, end + 1) - n) * math.log(0.4)
        return math.log(counts[text[end : end + 1]] / total) + (min(order, end + 1) - 1) * math.log(0.4)

    expected = sorted((str(i), len(t), round(sum(value(t, k) for k in range(len(t))), 6)) for (i, _), t in zip(rows, texts))
    documents = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, block long")
    got = lm_score.scores(documents, order).collect()
    assert sorted((str(r.doc_id), r.n_words, round(r.log_score, 6) + 0.0) for r in got) == expected


def test_no_documents(spark):
    assert lm_score.scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0
