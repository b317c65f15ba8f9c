"""Runs of lines that stand in the data more than once, removed but for their first copy.

A run is worth removing if it has ``LEAST_LINES`` lines, or fewer lines but
more than ``FEW_WORDS`` words: a long passage often stands on a single line.

This is a suffix array over sequences of line ids, built by prefix doubling.
Each place where a line starts is ranked by the lines that follow it: first by
one line, then by two, and so on up to ``LEAST_LINES``. The ranks of a place
and of the next one together give its rank by one line more, so the prefixes
that are joined overlap; no length is passed over, as a run of any length can
have enough words. A rank is the first place with the same lines, which
puts equal beginnings side by side as an alphabetical order would, and needs
no sort of all places. Places of one rank form an interval of suffixes whose
common prefix is at least that long. Places alone in their interval drop out
at once, so each round only handles what is still repeated. In an interval
the first place stays and the others are copies; copies that touch or overlap
are parts of one longer run and are merged into it.

"First" means the smaller key, then the earlier line. Matches never reach over
the end of a text. A null text is an empty one, which is one empty line. Words
are what white space parts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.stored import free_name, numbered, stored

#: Lines in the shortest run that is removed whatever its words.
LEAST_LINES = 3
#: A run of fewer lines is removed if it has more words than this.
FEW_WORDS = 50


def _intervals(places: DataFrame, by: list[str]) -> DataFrame:
    """Rank ``places`` (place, line_words, words, and the columns ``by``) anew; those alone in their interval are left out."""
    # Stored, as adaptive execution splits a heavy rank's rows only in joins with a table.
    ranks = stored(places.groupBy(*by).agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
                   .drop("n"), "ranks")
    return places.join(ranks, by).select("place", "line_words", "words", F.col("first").alias("rank"))


def later_copies(lines: DataFrame, least: int = LEAST_LINES) -> DataFrame:
    """``lines`` (place: struct of key, row and at; line; words) to the runs (row, at, end) that an earlier place has too.

    Runs have ``least`` lines, or fewer if they have enough words.
    """
    places = stored(_intervals(lines.withColumn("line_words", F.col("words")), ["line"]), "places")
    ahead = Window.partitionBy("place.key", "place.row").orderBy("place.at").rangeBetween(1, 1)
    found = []
    for size in range(1, least + 1):
        if size > 1:
            pairs = (places.withColumn("next", F.first(F.struct("rank", "words")).over(ahead)).filter("next is not null")
                     .select("place", "line_words", (F.col("line_words") + F.col("next.words")).alias("words"), "rank",
                             F.col("next.rank").alias("next")))
            places = stored(_intervals(pairs, ["rank", "next"]), "places")
        copies = places.filter("place != rank")
        if size < least:
            copies = copies.filter(F.col("words") > FEW_WORDS)
        found.append(copies.select("place.row", "place.at", (F.col("place.at") + size).alias("end")))
    return reduce(DataFrame.union, found)


def repeated_runs(lines: DataFrame, least: int = LEAST_LINES) -> DataFrame:
    """One row (row, starts, ends) for each row with later copies: its repeated runs, merged and in order."""
    along = Window.partitionBy("row").orderBy("at")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    new_run = F.coalesce(F.col("at") > F.max("end").over(before), F.lit(True)).cast("int")
    runs = (later_copies(lines, least).withColumn("new", new_run).withColumn("run", F.sum("new").over(along))
            .groupBy("row", "run").agg(F.min("at").alias("start"), F.max("end").alias("end")))
    in_order = runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("runs"))
    return in_order.select("row", F.col("runs.start").alias("starts"), F.col("runs.end").alias("ends"))


def drop_repeated_runs(df: DataFrame, key: str, text: str = "text", least: int = LEAST_LINES) -> DataFrame:
    """The rows of ``df`` with later copies of line runs cut out of ``text``.

    Adds ``n_lines`` (before), ``n_removed`` and ``n_runs``; columns of ``df``
    with these names are replaced.
    """
    rows, row = numbered(df, "rows")
    split = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    lines = rows.select(F.col(key).alias("key"), F.col(row).alias("row"), F.posexplode(split).alias("at", "line"))
    words = F.regexp_count("line", F.lit(r"(?U)\S+"))
    runs = repeated_runs(lines.select(F.struct("key", "row", "at").alias("place"), F.md5("line").alias("line"),
                                      words.alias("words")), least)
    parts, starts, ends = (free_name(df, name) for name in ("lines", "starts", "ends"))
    none = F.array().cast("array<int>")
    found = runs.select(F.col("row").alias(row), F.col("starts").alias(starts), F.col("ends").alias(ends))
    # Runs grow with the texts, so both sides are dealt out by row at every size.
    cut = (rows.join(found.hint("merge"), row, "left")
           .withColumns({parts: split, starts: F.coalesce(starts, none), ends: F.coalesce(ends, none)}))
    # What stays lies between the end of one run and the start of the next.
    between = F.zip_with(F.concat(F.array(F.lit(0)), ends), F.concat(starts, F.array(F.size(parts))),
                         lambda a, b: F.slice(parts, a + 1, b - a))
    removed = F.aggregate(F.zip_with(starts, ends, lambda a, b: b - a), F.lit(0), lambda total, n: total + n)
    added = {"n_lines": F.size(parts), "n_removed": removed, "n_runs": F.size(starts)}
    kept = F.when(F.size(starts) == 0, F.col(text)).otherwise(F.array_join(F.flatten(between), "\n"))
    return cut.select(*[kept.alias(c) if c == text else F.col(c) for c in df.columns if c not in added],
                      *[value.cast("long").alias(name) for name, value in added.items()])


def without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its text without line runs that an earlier document, or an earlier part of it, already has."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_runs(docs, "doc_id")
