import random
import re

import xxhash
from pyspark.sql import functions as F

from reelstats.llm import near_copies
from reelstats.llm.components import components


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(nodes, links):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least


def test_fingerprints(monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 7)
    texts = ["", " \n", "One", "One two", "É one TWO three", "a b c d  e\x0bf\ng h a b c d " * 40, "x y " * 50]
    for text in texts:
        assert near_copies.fingerprint(text) % 2**64 == _fingerprint(text)


def test_links_are_those_of_all_pairs(spark):
    rng = random.Random(3)
    prints = {0, 1, 3, 2**63, 2**64 - 1, 2**64 - 4}
    for _ in range(40):
        start = rng.getrandbits(64)
        prints |= {start} | {start ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(9)}
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    got = {frozenset((r.a, r.b)) for r in
           near_copies.links(spark.createDataFrame(signed, "fingerprint long")).collect()}
    expected = {frozenset((a, b)) for (a,) in signed for (b,) in signed
                if a != b and (a % 2**64 ^ b % 2**64).bit_count() <= 2}
    assert got == expected


def test_cells_of_few_fingerprints_are_not_broadcast(spark, tmp_path):
    # A small table, whose rows the search multiplies.
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{tmp_path}/prints")
    links = near_copies.links(spark.read.parquet(f"{tmp_path}/prints"))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200)]
    links += [(7, 7), (5, 4), (300, 301), (300, 301)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in components(df).collect()}
    expected = _groups({x for link in links for x in link}, links)
    assert got.keys() == expected.keys()
    assert len({(got[n], expected[n]) for n in got}) == len(set(got.values())) == len(set(expected.values()))


def test_grouping_odd_rows(spark):
    words = [f"w{i}" for i in range(400)]
    near = " ".join(words)
    rows = [(5, None, 1), (3, "", 1), (9, " \t", 1), (4, near, 1), (8, near.upper(), 1), (7, near + " end", 1), (7, "z", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    prints = {(k, t): _fingerprint(t) for k, t, _ in rows}
    expected = {}
    for (k, t), p in prints.items():
        near_ones = [j for (j, _), q in prints.items() if (p ^ q).bit_count() <= 2]
        expected[k, p] = min(near_ones)
    got = {(r.doc_id, r.fingerprint % 2**64): r.component_id for r in near_copies.grouped(df, "doc_id").collect()}
    assert got == expected
    kept = near_copies.drop_near_copies(df)
    assert kept.columns == df.columns
    linked = [(p, q) for p in prints.values() for q in prints.values() if (p ^ q).bit_count() <= 2]
    assert kept.count() == len(set(_groups(set(prints.values()), linked).values()))
    assert near_copies.drop_near_copies(df.limit(0)).count() == 0
