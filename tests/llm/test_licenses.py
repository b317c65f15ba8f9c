import re

import pytest

from reelstats.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _expected(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, n.label) for n in licenses.PHRASES for i in range(len(words))
              if words[i:i + len(n.words.split())] == n.words.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_are_found_word_for_word(spark):
    texts = [None, "", " \0 ", "MIT License", "mit\0license", "mit licenses", "The MIT-License, or CC BY CC BY by cc by.",
             "GNU General Public License; GNU general license", "apache  License É License apache", "ccKby cc by",
             "gnu general public " * 3 + "license", "public license mit license mit license apache license 2.0",
             "x " * 40_000 + "mit license", "cc", "mit license " * 3000]
    df = spark.createDataFrame([(i % 9, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, gram string")
    got = sorted(map(tuple, licenses.find_licenses(df, "doc_id").select(
        "key", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()), key=str)
    assert got == sorted([(i % 9, *_expected(t)) for i, t in enumerate(texts)], key=str)
    assert licenses.find_licenses(df.limit(0), "doc_id").count() == 0


def test_only_letters_a_to_z_change_case(spark):
    phrases = (licenses.Notice("kind", "kind work"), licenses.Notice("école", "école work"))
    texts = ["KIND Work", "\u212aind work", "École work", "école WORK", "kind", "work", "kind\u00a0work", "kind work\ud7ffs"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_licenses(df, "doc_id", phrases=phrases)
    assert {r.key: (r.n_words, r.labels) for r in found.collect()} == {
        0: (2, "kind"), 1: (2, ""), 2: (2, ""), 3: (2, "école"), 4: (1, ""), 5: (1, ""), 6: (1, ""), 7: (2, "")}


def test_a_text_is_split_into_words_once(spark, tmp_path):
    spark.createDataFrame([(7, "The MIT License")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    plan = licenses.license_labels(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_sentences_may_differ_in_part(spark):
    whole = licenses.SENTENCES[0].words
    words = whole.split()
    texts = {1: "intro " + whole.upper() + " end", 2: " ".join(words[:12] + ["(new)", "words"] + words[12:]),
             3: " ".join(words[:6]), 4: " ".join(reversed(words)), 5: " ".join(words[:20] + words[22:])}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.key: r for r in licenses.find_licenses(df, "doc_id").collect()}
    assert {k for k, r in got.items() if r.labels == "mit"} == {1, 2, 5}
    assert got[1].score == 1.0 and 0.6 <= got[2].score < 1 and got[3].score == 0
    assert all(r.n_base == 0 and r.base_labels == "" for r in got.values())


def test_a_repeated_part_is_not_a_notice(spark):
    bsd = next(n.words for n in licenses.SENTENCES if n.label == "bsd")
    texts = {1: "redistribution and use in source " * 10, 2: "redistribution and use in source " * 10 + bsd,
             3: f"{bsd} {bsd} x {bsd}", 4: "permitted provided that the following conditions are met " * 40}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.key: (r.labels, r.score) for r in licenses.find_licenses(df, "doc_id").collect()}
    assert got == {1: ("", 0.0), 2: ("bsd", 1.0), 3: ("bsd", 1.0), 4: ("", 0.0)}
    starts = sorted(r.start for r in licenses.spans(df.filter("doc_id = 3"), "doc_id").filter("label = 'bsd'").collect())
    n = len(bsd.split())
    assert starts == [0, n, 2 * n + 1]


def test_a_notice_too_long_to_verify_is_refused(spark):
    df = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    with pytest.raises(ValueError, match="at most"):
        licenses.spans(df, "doc_id", sentences=(licenses.Notice("long", "word " * 80 + "end"),))


def test_documents_keep_their_columns(spark, tmp_path):
    rows = [(7, "The MIT License"), (8, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = licenses.license_labels(spark, str(tmp_path))
    assert dict(got.dtypes) == {"doc_id": "bigint", "n_words": "bigint", "n_base": "bigint", "first_word": "bigint",
                                "last_word": "bigint", "base_labels": "string", "labels": "string", "score": "double"}
    assert sorted(map(tuple, got.collect())) == [(7, 3, 1, 1, 1, "mit", "mit", 1.0), (8, 0, 0, None, None, "", "", 0.0)]
