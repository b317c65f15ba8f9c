import random

import numpy as np
import pytest

from reelstats.llm import repeats, suffixes


def _expected(rows, length):
    """Look at every string of the texts in order and cut those seen before."""
    seen, out = set(), []
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            part = data[i:i + length]
            if part in seen:
                gone[i:i + length] = True
            seen.add(part)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        out.append((key, kept, len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())))
    return out


@pytest.mark.parametrize("length", [1, 2, 5, 9])
def test_equal_strings_are_those_of_a_plain_search(length):
    rng = random.Random(length)
    for _ in range(200):
        texts = [bytes(rng.choice(b"ab\0\xff") if rng.random() < 0.3 else 97 for _ in range(rng.randint(0, 25)))
                 for _ in range(rng.randint(1, 6))]
        got, expected = {}, {}
        for group, text, offset in zip(*(x.tolist() for x in suffixes.equal_strings(texts, length)), strict=True):
            got.setdefault(group, []).append((text, offset))
        for i, text in enumerate(texts):
            for at in range(len(text) - length + 1):
                expected.setdefault(text[at:at + length], []).append((i, at))
        assert sorted(map(sorted, got.values())) == sorted(expected.values())


def test_repeats_are_those_of_a_plain_search(spark, monkeypatch):
    rng = random.Random(4)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 9000)
    monkeypatch.setattr(repeats, "STRIDE", 700)
    monkeypatch.setattr(repeats, "SORTED_BYTES", 5000)
    prose = lambda n: "".join(rng.choices("abcdefgh é漢", k=n))
    passages = [prose(n) for n in (60, 99, 100, 101, 150, 400, 900)]
    rows = [(i, "".join(rng.choice([prose(rng.randint(0, 150)), rng.choice(passages), rng.choice(passages)[7:-3]])
                        for _ in range(rng.randint(0, 9)))) for i in range(0, 300, 2)]
    rows += [(i, passages[5] + prose(40)) for i in range(1, 80, 2)]
    rows += [(501, "x" * 3000), (502, "xy" * 700), (503, None), (504, ""), (None, passages[6]), (505, prose(30_000)),
             (506, "z" * 99), (507, "z" * 99), (508, "q" * 101)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = repeats.without_repeats(df, "doc_id").select("key", "kept", "n_bytes", "n_removed", "n_spans").collect()
    as_rows = [(k, bytes(b), *rest) for k, b, *rest in got]
    assert sorted(as_rows, key=lambda r: (r[0] is not None, r[0])) == _expected(rows, repeats.LENGTH)


def test_a_passage_of_very_many_texts_is_shared_out(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SORTED_BYTES", 20_000)
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = prose(500)
    rows = [(i, prose(120) + passage + prose(120)) for i in range(600)]
    sizes, search = spark.sparkContext.accumulator(0), repeats.equal_strings

    def counted(texts, length):
        sizes.add(sum(map(len, texts)))
        return search(texts, length)

    monkeypatch.setattr(repeats, "equal_strings", counted)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = repeats.without_repeats(df, "doc_id").select("key", "kept", "n_bytes", "n_removed", "n_spans").collect()
    assert sorted((k, bytes(b), *rest) for k, b, *rest in got) == _expected(rows, repeats.LENGTH)
    assert sizes.value < 40_000  # the edges alone have 600 different sections each


def test_odd_rows(spark):
    text = "one text that is longer than a hundred bytes " * 3
    rows = [(7, text, "x"), (7, text, "y"), (None, "", "x"), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    assert sorted(len(r.kept) for r in repeats.without_repeats(df, "doc_id").collect()) == [0, 0, 0, len(text)]
    assert repeats.without_repeats(df.limit(0), "doc_id").count() == 0
