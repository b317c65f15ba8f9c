import random

import pytest

from reelstats.llm import line_runs


def _expected(rows, least, few_words=50):
    """Look at every run of ``least`` lines, or of fewer with many words, in order and cut those seen before."""
    seen, out = set(), {}
    for key, text in rows:
        lines, cut = (text or "").split("\n"), set()
        for i in range(len(lines)):
            for size in range(1, min(least, len(lines) - i) + 1):
                run = tuple(lines[i:i + size])
                if size == least or len(" ".join(run).split()) > few_words:
                    if run in seen:
                        cut.update(range(i, i + size))
                    seen.add(run)
        runs = sum(i - 1 not in cut for i in cut)
        kept = "\n".join(line for i, line in enumerate(lines) if i not in cut) if cut else text
        out[key] = (kept, len(lines), len(cut), runs)
    return out


@pytest.mark.parametrize("least", [1, 3, 4])
def test_runs_are_those_of_a_plain_search(spark, least):
    rng = random.Random(least)
    rows = [(i, "\n".join(rng.choice("abc") * (rng.random() < 0.9) + rng.choice(["", "", "x"])
                          for _ in range(rng.randint(1, 12)))) for i in range(60)]
    rows += [(100 + i, "one\ntwo\nthree\nfour\nfive") for i in range(50)]
    rows += [(200, None), (201, ""), (202, "\n\n\n\n"), (203, "line\n" * 3000), (204, "q\r\nr\r\ns\r\nt")]
    df = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, row_number int").repartition(5)
    out = line_runs.drop_repeated_runs(df, "doc_id", least=least)
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed, r.n_runs) for r in out.collect()}
    assert got == _expected(rows, least)


def test_long_passages_on_few_lines_are_removed(spark):
    long, half = " ".join(f"w{i}" for i in range(51)), " ".join(f"v{i}" for i in range(26))
    rows = [(1, long), (2, long), (3, f"a\n{long}\nb"), (4, f"{half}\n{half}x"), (5, f"c\n{half}\n{half}x\nd"),
            (6, half), (7, long[4:]), (8, f"{long}\ne"), (9, f"f\n{long}\ne"), (10, long[4:])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_runs.drop_repeated_runs(df, "doc_id").collect()}
    assert got == dict(rows) | {2: "", 3: "a\nb", 5: "c\nd", 8: "e", 9: "f"}


@pytest.mark.parametrize("least", [2, 3, 5])
def test_runs_with_many_words_are_those_of_a_plain_search(spark, monkeypatch, least):
    monkeypatch.setattr(line_runs, "FEW_WORDS", 4)
    rng = random.Random(least)
    rows = [(i, "\n".join(" ".join(rng.choices("ab", k=rng.choice([0, 1, 1, 2, 3, 5])))
                          for _ in range(rng.randint(1, 9)))) for i in range(150)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    out = line_runs.drop_repeated_runs(df, "doc_id", least=least)
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed, r.n_runs) for r in out.collect()}
    assert got == _expected(rows, least, 4)


def test_odd_rows(spark):
    text = "a\nb\nc"
    rows = [(None, text, "x"), (None, text, "x"), (1, text, None), (1, text, None), (2, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    out = line_runs.drop_repeated_runs(df, "doc_id")
    assert out.columns == ["doc_id", "text", "n_lines", "n_removed", "n_runs"]
    assert sorted(r.text or "" for r in out.collect()) == ["", "", "", "", text]
    assert line_runs.drop_repeated_runs(df.limit(0), "doc_id").count() == 0
