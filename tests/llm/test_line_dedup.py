import random

from glyphmill.llm import line_dedup


def brute(rows, run):
    """Cut every line of a window that occurred before, with places ordered by id and text."""
    seen, out = {}, {}
    texts = sorted({(i is not None, i or 0, t) for i, t in rows if t is not None}, key=lambda r: (r[0], r[1]))
    for _, i, text in texts:
        lines = text.split("\n")
        gone = set()
        for k in range(len(lines) - run + 1):
            window = tuple(lines[k : k + run])
            if window in seen:
                gone.update(range(k, k + run))
            seen.setdefault(window, True)
        out[i, text] = "\n".join(line for k, line in enumerate(lines) if k not in gone), len(lines), len(gone)
    return out


def test_equals_brute_force(spark):
    chance = random.Random(8)
    own = [f"line {i}" for i in range(400)] + ["", "common", "common"]
    runs = [chance.choices(own, k=n) for n in (2, 3, 4, 9, 40)] + [["common"] * 5]
    rows = []
    for i in range(150):
        lines = []
        for _ in range(chance.randint(1, 5)):
            lines += chance.choice(runs) if chance.random() < 0.4 else chance.choices(own, k=chance.randint(1, 6))
        rows.append((i, "\n".join(lines)))
    rows += [(None, "\n".join(runs[3])), (400, None), (401, ""), (402, "\n\n\n\n\n\n"), (9, rows[9][1])]
    documents = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, `lines.x` string")
    for run in (3, 5):
        expected = brute(rows, run)
        got = line_dedup.without_repeats(documents, run)
        assert got.columns == ["doc_id", "text", "lines.x", "n_lines", "n_removed_lines"]
        found = sorted(((r[0] or 0, r[1], r[3], r[4]) for r in got.collect()), key=str)
        assert found == sorted(((i or 0, *(expected[i or 0, t] if t is not None else (None, 0, 0))) for i, t in rows), key=str)


def test_no_documents(spark):
    assert line_dedup.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_passages_go_on_any_number_of_lines(spark):
    # made-up texts
    long, other = (" ".join(f"{word}{i}" for i in range(20)) for word in ("a", "b"))
    half, rest = (" ".join(f"{word}{i}" for i in range(8)) for word in ("c", "d"))
    unspaced = "".join(map(chr, range(0x4E00, 0x4E14)))
    texts = [
        (f"{long}\nshort\n{half}\n{rest}\n{unspaced}", None),
        (long, ""),
        (f"new\n{long}\nshort", "new"),
        (f"{half}\n{rest}", ""),
        (f"{rest}\n{half}", f"{rest}\n{half}"),
        ("short", "short"),
        (f"short\n{other}", f"short\n{other}"),
        (f"{other}\n{unspaced}\nshort", "short"),
    ]
    documents = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    got = [r.text for r in line_dedup.without_repeats(documents).orderBy("doc_id").collect()]
    assert got == [text if kept is None else kept for text, kept in texts]


def test_both_measures_equal_brute_force(spark):
    chance = random.Random(3)
    own = [" ".join(chance.choices("abcdefgh", k=k)) for k in (0, 1, 2, 3, 5, 7, 9, 12) for _ in range(2)]
    texts = ["\n".join(chance.choices(own, k=chance.randint(1, 6))) for _ in range(120)]
    seen, expected = set(), []
    for text in texts:
        lines, gone = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                window = tuple(lines[start:end])
                if len(window) >= 4 or sum(len(line.split()) for line in window) >= 10:
                    gone.update(range(start, end) if window in seen else ())
                    seen.add(window)
        expected.append("\n".join(line for k, line in enumerate(lines) if k not in gone))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = line_dedup.without_repeats(documents, 4, 10).orderBy("doc_id").collect()
    assert [r.text for r in got] == expected
