import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from glyphmill.llm import token_store as store
from glyphmill.llm.common import stored
from glyphmill.llm.tokens import tokenizer_json


def test_round_trip(spark):
    chance = random.Random(1)
    words = ["".join(chance.choices("abcdeé", k=6)) for _ in range(3000)]
    rows = [(7 * i % 997, " ".join(chance.choices(words, k=chance.choice([1, 50, 700]))), "own") for i in range(997)]
    rows += [(2000, None, None), (2001, "", "x"), (2002, "  \n\n x", "x"), (3, "again", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    definition = tokenizer_json("byte_bpe_50k.json")
    form = store.trained(documents, definition, 0)
    assert form.dictionary
    shards = store.placed(stored(store.encoded(documents, form), "t"))
    got = [tuple(r) for r in store.decoded(shards, form).collect()]
    plain, start, expected = Tokenizer.from_str(definition), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(got, key=lambda r: r[1]) == expected
    shard = shards.where("array_contains(doc_ids, 3)").first().asDict()
    place = shard["doc_ids"].index(3)
    ids = store.document(shard, place, form)
    assert plain.encode(min(r[1] for r in rows if r[0] == 3), add_special_tokens=False).ids + [0] == ids.tolist()


def test_few_or_no_documents(spark):
    definition = tokenizer_json("byte_bpe_50k.json")
    for rows in ([], [(None, None)]):
        documents = spark.createDataFrame(rows, "doc_id long, text string")
        form = store.trained(documents, definition, 0)
        got = store.decoded(store.placed(stored(store.encoded(documents, form), "t")), form).collect()
        assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(None, 0, 1)] * len(rows)


def test_short_documents_share_a_dictionary(spark):
    words = "the quick brown fox jumps over a lazy dog near some old river bank".split()
    texts = [" ".join(words[(i * k) % len(words)] for k in range(1, 12)) + f" {i}" for i in range(300)]  # made-up texts
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    definition = tokenizer_json("byte_bpe_50k.json")
    form = store.trained(documents, definition, 0)
    assert form.dictionary
    size = lambda form: sum(len(r.frames) for r in store.encoded(documents, form).collect())
    assert size(form) < size(store.Format(definition, 0, b""))
    assert not store.trained(documents.limit(1), definition, 0).dictionary
