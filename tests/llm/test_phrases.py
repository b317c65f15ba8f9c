"""Phrases against a plain count over all texts at once."""

import random
import re
from collections import Counter, defaultdict

import pytest

from reelstats.llm import phrases


def plain(rows, least, longest, top, covered):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        kept = []
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        for p in candidates:
            if any(len(q) > len(p) and 100 * f[q] >= covered * f[p] and inside(p, q) for q in candidates):
                continue
            score, _, l, r = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                 for k in range(1, len(p)))
            kept.append((-score, -f[p], " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


def texts():
    """Made-up texts of few words, so that many phrases recur."""
    draw = random.Random(5)
    words = "new york City the of a to Ünter İs state x y ''  ".split(" ")
    rows = [(draw.choice(["en", "de", None]), draw.choice(["", " ", "\t"]) + "".join(
        draw.choice(words) + draw.choices([" ", "  ", "\t", ", ", ".", "\r\n", "\x0b"], [20, 2, 1, 2, 1, 1, 1])[0]
        for _ in range(draw.randrange(60)))) for _ in range(300)]
    return rows + [("en", "New York state " * 400), ("en", None), ("fr", ""), (None, "."), ("und", "a to a to a to")] * 2


@pytest.mark.parametrize("least,top", [(5, 2000), (12, 7)])
def test_phrases_match_plain_counts(spark, least, top):
    rows = texts()
    frame = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(6)
    got = phrases.collocations(frame, least, 4, top, 80, counted=500)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, least, 4, top, 80)


def test_result_columns_and_no_texts(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    result = phrases.document_phrases(spark, str(tmp_path))
    assert result.dtypes == [("lang", "string"), ("rank", "bigint"), ("phrase", "string"), ("a", "bigint"),
                             ("l", "bigint"), ("r", "bigint"), ("n", "bigint"), ("score", "bigint")]
    assert result.count() == 0


def test_products_beyond_64_bits(spark):
    row = spark.range(1).select(phrases._exact_floor(2_000_000, phrases.F.lit(9 * 10**18), phrases.F.lit(9 * 10**18 + 7)))
    assert row.first()[0] == 2_000_000 * 9 * 10**18 // (9 * 10**18 + 7)


def test_long_texts_and_stripes_in_parts(monkeypatch):
    text, numbers = "b,a b  c a\tb " * 50 + "\nB", phrases._Numbers()
    whole = [*numbers.of(text)]
    monkeypatch.setattr(phrases, "SPLIT_BYTES", 7)
    assert [i for part in numbers.of(text) for i in part] == [i for part in whole for i in part]
    monkeypatch.setattr(phrases, "ROW_WORDS", 2)
    ids = phrases.np.concatenate(whole)
    stripes = [*phrases._short_stripes("en", ids, *phrases._names(numbers))]
    rows = sorted((r for b in stripes for r in b.to_pylist()), key=lambda r: (r["prefix"], r["slice"]))
    assert max(len(r["words"]) for r in rows) <= 2
    single = [phrases.pa.RecordBatch.from_pylist([r], stripes[0].schema) for r in rows]
    summed = {(r["prefix"], r["word"]): r["n"] for b in phrases._merge(iter(single), 1) for r in b.to_pylist()}
    assert summed == {("", ""): 301, ("", "a"): 100, ("", "b"): 151, ("", "c"): 50, ("a", "b"): 100, ("b", "c"): 50,
                      ("c", "a"): 50, ("b", "b"): 49}
