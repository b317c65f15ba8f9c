import hashlib
from collections import defaultdict

from reelstats.llm import exact_copies


def _check(rows, marked):
    groups = defaultdict(list)
    for key, text in rows:
        groups[text or ""].append(key)
    assert len(marked) == len(rows)
    kept = defaultdict(int)
    digests = {hashlib.sha256(t.encode()).hexdigest(): t for t in groups}
    for r in marked:
        keys = groups[digests[r.text_sha256]]
        assert r.group_size == len(keys)
        assert r.keep_key == max((k for k in keys if k is not None), default=None)
        kept[r.text_sha256] += r.kept
        assert not r.kept or r.key == r.keep_key
    assert set(kept.values()) <= {1}


def test_copies_spread_over_partitions_form_one_group(spark):
    rows = [(i, "same text") for i in range(500)]
    rows += [(1000 + i, f"same text {i % 40}") for i in range(200)]
    rows += [(2000, None), (2001, ""), (2002, " "), (None, None), (None, "alone"), (2003, "y" * 200_000),
             (2004, "y" * 200_000), (2005, "y" * 199_999), (2006, "Same text"), (2006, "Same text")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    marked = exact_copies.mark_copies(df, "doc_id").collect()
    _check(rows, marked)


def test_one_text_only(spark):
    rows = [(i, "x") for i in range(300)]
    _check(rows, exact_copies.mark_copies(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect())


def test_dropping_keeps_whole_rows(spark):
    rows = [(1, "a", "p"), (2, "a", "q"), (3, "b", None), (3, "b", None), (None, None, "z"), (None, "", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, row_number string")
    out = exact_copies.drop_copies(df, "doc_id")
    assert out.columns == df.columns
    got = sorted(map(tuple, out.collect()), key=str)
    assert len(got) == 3 and (2, "a", "q") in got and (3, "b", None) in got
    assert exact_copies.drop_copies(df.limit(0), "doc_id").count() == 0
