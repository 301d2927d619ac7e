import zlib

import numpy as np
from tokenizers import Tokenizer

from glyphmill.llm import packing
from glyphmill.llm.tokens import Encoder, tokenizer_json

ODD_TEXTS = ["", " ", "a", "a  b", "a   b", "x\n\ny", "x \n y  ", "tab\there \t z", "nul\0 byte", "é  ü　　w", "\x1c.\x1c \x1d", "Don't 12 <|endoftext|> stop", "\n\nlead", "end\n\n", " ́x"]


def test_ids_equal_those_of_whole_texts():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        definition = tokenizer_json(name)
        plain, ours = Tokenizer.from_str(definition), Encoder(definition)
        texts = ODD_TEXTS + [" ".join(ODD_TEXTS), "\n".join(ODD_TEXTS)]
        assert [i.tolist() for i in ours.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
        assert ours.encode([]) == []


def test_sequences_are_gapless_and_few(spark):
    chance = np.random.default_rng(3)
    texts = [" ".join(["word"] * int(n)) for n in chance.integers(1, 90, 1800)] + [None, "", "word " * 300, "word " * 300]
    rows = [(i % 1790, t, "x") for i, t in enumerate(texts)]  # some ids repeat
    definition = tokenizer_json("word_bpe_49k.json")
    documents = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    got = packing.pack(packing.pieces(documents, definition, 1, 100), 100, block=700).collect()
    ids = {t: Tokenizer.from_str(definition).encode(t or "", add_special_tokens=False).ids + [1] for t in set(texts)}
    expected = sorted((i, k, s, len(ids[t][s : s + 100]), zlib.crc32(np.array(ids[t][s : s + 100], "<u4").tobytes())) for i, t, _ in rows for k, s in enumerate(range(0, len(ids[t]), 100)))
    assert sorted(tuple(r)[:5] for r in got) == expected
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    plain = packing.Packing([r.length for r in got], 100)  # best fit over all pieces at once
    plain.place(sorted(range(len(got)), key=lambda i: -got[i].length))
    assert len(sequences) <= 1.01 * len(plain.groups)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, tokenizer_json("word_bpe_49k.json")).count() == 0
