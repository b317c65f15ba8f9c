"""License notices in texts, found by voting along diagonals.

Notices are known by their runs of a few words. The first two words of every run
are hashed and joined to the hashes of all neighbouring words in a text, and the
whole run is then compared word for word. A match at word i of the text and word
j of a notice votes for the diagonal i - j: where the notice would start in the
text. An unbroken copy puts all its votes on one diagonal; words put in or left
out move later votes to a diagonal close by, so neighbouring diagonals are merged.
In a span each place of the notice counts once, however often the text repeats
it. A span counts if it holds enough of the notice's places.

Phrases that name a license must match word for word, with all votes on one
diagonal. Sentences from license texts may differ in part.

Letters A-Z are lower-cased; words are runs of digits, letters and all
characters beyond ASCII. A null or empty text has no words. Each row of the
input gives one row, whatever its key.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class Notice(NamedTuple):
    label: str
    words: str


#: Names of licenses. They count only where the words stand together.
PHRASES = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
)

#: Typical sentences of the licenses themselves.
SENTENCES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met"),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the "
                     "license at"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license as published by the free software foundation"),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license"),
)

PHRASE_GRAM = 2
SENTENCE_GRAM = 4
#: Diagonals at most this many words from a span's own one belong to the same copy of a sentence.
NEIGHBOURS = 5
#: The part of a sentence's word runs that a span must hold.
LEAST_SHARE = 0.6
#: Places of a notice are the bits of a whole number.
MOST_PLACES = 63

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: All ASCII characters but digits and letters.
_SEPARATORS = r"[\x00-/:-@\[-`{-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text as an array, with their letters as they are; an empty one where there are none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATORS), "")


def _pair(word: Column, following: Column) -> Column:
    """A hash of two neighbouring words that is the same in any case."""
    return F.xxhash64(F.lower(word), F.lower(following))


def _run(words: Column, at: Column, size: Column) -> Column:
    """The ``size`` words from place ``at`` on, counted from 0, with letters A-Z lower-cased."""
    return F.translate(F.array_join(F.slice(words, at + 1, size), " "), _UPPER, _UPPER.lower())


def _notice_runs(spark: SparkSession, notices: list[tuple[Notice, int, bool]]) -> DataFrame:
    """A row for each word run of each notice: a few hundred, whatever the data. Its words are counted from 1."""
    rows = []
    for n, (notice, size, exact) in enumerate(notices):
        words = notice.words.split(" ")
        total = len(words) - size + 1
        if total > MOST_PLACES:
            raise ValueError(f"a notice may hold at most {MOST_PLACES + size - 1} words: {notice.words[:60]}...")
        rows += [(n, notice.label, exact, total, at + 1, size, words[at:at + size]) for at in range(total)]
    table = spark.createDataFrame(rows, "notice int, label string, exact boolean, total long, notice_at int, size int, "
                                        "run array<string>")
    return table.withColumns({"pair": _pair(F.get("run", F.lit(0)), F.get("run", F.lit(1))), "run": F.array_join("run", " ")})


def spans(df: DataFrame, key: str, text: str = "text", phrases: tuple = PHRASES,
          sentences: tuple = SENTENCES) -> DataFrame:
    """One row for each notice found in a row of ``df``, and one with a null ``label`` for each row itself.

    ``row`` tells rows apart; ``start`` is the word at which the notice starts,
    ``share`` the part of it that is there, ``exact`` whether it is a phrase.
    """
    notices = [(p, PHRASE_GRAM, True) for p in phrases] + [(s, SENTENCE_GRAM, False) for s in sentences]
    known = _notice_runs(df.sparkSession, notices)
    # An empty word before each text always finds this partner, so that texts without notices stay.
    mark = df.sparkSession.range(1).select(
        F.lit(-1).alias("notice"), F.lit(None).cast("string").alias("label"), F.lit(True).alias("exact"),
        F.lit(1).cast("long").alias("total"), F.lit(0).alias("notice_at"), F.lit(1).alias("size"), F.lit("").alias("run"),
        F.lit(0).cast("long").alias("pair"))
    known = known.unionByName(mark)
    texts = df.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                      F.concat(F.array(F.lit("")), words_of(F.col(text))).alias("words"))
    # Not the plain posexplode: Spark would first split every text once more, to leave out those without words.
    places = texts.select("row", "key", (F.size("words") - 1).cast("long").alias("n_words"), "words",
                          F.posexplode_outer("words").alias("at", "word"))
    pairs = places.withColumn("pair", F.when(F.col("at") == 0, F.lit(0).cast("long")).otherwise(
        _pair(F.col("word"), F.get("words", F.col("at") + 1))))
    same = ["row", "key", "n_words", "notice", "label", "exact", "total"]
    votes = (pairs.join(F.broadcast(known), "pair").filter(_run(F.col("words"), F.col("at"), F.col("size")) == F.col("run"))
             .groupBy(*same, (F.col("at") - F.col("notice_at")).alias("start"))
             .agg(F.expr("bit_or(shiftleft(1L, notice_at))").alias("places")))
    near = Window.partitionBy("row", "notice").orderBy("start").rangeBetween(-NEIGHBOURS, NEIGHBOURS)
    merged = F.when(F.col("exact"), F.col("places")).otherwise(F.bit_or("places").over(near))
    share = votes.withColumn("share", F.bit_count(merged) / F.col("total"))
    # Diagonals next to each other can hold the same copy: the fullest one stands for it, the first among equals.
    fullest = F.max(F.struct("share", -F.col("start"))).over(near) == F.struct("share", -F.col("start"))
    return share.withColumn("fullest", fullest).filter(
        F.when(F.col("exact"), F.col("share") == 1).otherwise(F.col("fullest") & (F.col("share") >= LEAST_SHARE))).select(
        "row", "key", "n_words", "label", "exact", "start", "share")


def find_licenses(df: DataFrame, key: str, text: str = "text", **notices) -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_words``, the named phrases and all labels.

    ``n_base`` counts the places of phrases, ``first_word`` and ``last_word``
    are the first and last of these; ``score`` is the share of the notice that
    is most complete, 0 without any.
    """
    found = spans(df, key, text, **notices)
    phrase = F.col("exact") & F.col("label").isNotNull()
    names = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    return found.groupBy("row", "key", "n_words").agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        names(F.when(phrase, F.col("label"))).alias("base_labels"), names(F.col("label")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("share"))), F.lit(0.0)).alias("score")).drop("row")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where it names licenses, and which ones its text falls under."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_licenses(docs, "doc_id").withColumnRenamed("key", "doc_id")
