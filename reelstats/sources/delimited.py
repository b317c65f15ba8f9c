"""Raw ``::``-delimited exports: reading text files and parsing lines.

The parsers take a DataFrame of ``(line_id, line)`` -- either a raw-line
table or :func:`read_text_lines` over text files -- and return every line
with its typed fields and a ``reason`` that is null for a valid line. Valid
and malformed lines are then split with :func:`valid_rows` and
:func:`malformed_rows`, so every input line lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.fields import (FIELD_SEPARATOR, decimal_value, field, field_count_of,
                                        seconds_ts, strip_trailing_cr, trailing_colons, whole_value)

REASON_BLANK = "blank line"
REASON_SHORT = "too few fields"
REASON_RATING = "rating is not a finite decimal number"


def _with_fields(lines: DataFrame) -> DataFrame:
    """Lines with ``_f`` (all pieces) and ``_n`` (field count).

    Staged projections keep every costly expression to one evaluation per
    row: Spark does not merge a projection into the next one when that would
    repeat a non-trivial expression.
    """
    text = lines.select("line_id", "line", strip_trailing_cr(F.col("line")).alias("_t"))
    pieces = text.select("line_id", "line", F.split(F.col("_t"), FIELD_SEPARATOR, -1).alias("_f"),
                         F.length(F.col("_t")).alias("_len"), trailing_colons(F.col("_t")).alias("_c"))
    return pieces.select("line_id", "line", "_f",
                         field_count_of(F.size(F.col("_f")), F.col("_len"), F.col("_c")).alias("_n"))


def _short_reason(n: Column, needed: int) -> Column:
    return (F.when(n == 0, F.lit(REASON_BLANK))
            .when(n < needed, F.lit(f"{REASON_SHORT}: need {needed}")))


def parse_user_lines(lines: DataFrame, min_fields: int = 3) -> DataFrame:
    """``user_id::gender::age[::...]`` -> line_id, line, user_id, gender, age, reason.

    ``min_fields=2`` accepts lines without an age (the cohort filter needs only
    id and gender); the age is then null for them.
    """
    f = _with_fields(lines)
    return f.select(
        "line_id", "line",
        field(F.col("_f"), 1).alias("user_id"),
        field(F.col("_f"), 2).alias("gender"),
        F.when(F.col("_n") >= 3, field(F.col("_f"), 3)).alias("age"),
        _short_reason(F.col("_n"), min_fields).alias("reason"),
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """``user_id::movie_id::rating[::epoch_seconds]`` -> typed fields and reason.

    The rating must be a finite decimal number; the time is null when the
    fourth field is absent or not a whole number.
    """
    f = _with_fields(lines).select(
        "line_id", "line", "_f", "_n",
        F.when(F.col("_n") >= 3, decimal_value(field(F.col("_f"), 3))).alias("rating"),
        F.when(F.col("_n") >= 4, whole_value(field(F.col("_f"), 4))).alias("_secs"))
    return f.select(
        "line_id", "line",
        field(F.col("_f"), 1).alias("user_id"),
        field(F.col("_f"), 2).alias("movie_id"),
        "rating",
        seconds_ts(F.col("_secs")).alias("ts"),
        F.coalesce(_short_reason(F.col("_n"), 3),
                   F.when(F.col("rating").isNull(), F.lit(REASON_RATING))).alias("reason"),
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """``movie_id::title[::genres]`` -> line_id, line, movie_id, title, reason."""
    f = _with_fields(lines)
    return f.select(
        "line_id", "line",
        field(F.col("_f"), 1).alias("movie_id"),
        field(F.col("_f"), 2).alias("title"),
        _short_reason(F.col("_n"), 2).alias("reason"),
    )


def _keep_where(parsed: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows meeting ``condition``, as a zero-or-one-element generator.

    A plain filter on the parsed reason would be pushed below the parsing
    projections (they are deterministic) and re-run the whole parse inside
    the scan; a generator keeps the parse to one evaluation per line.
    """
    one = F.array(F.struct(*[F.col(c) for c in columns]))
    return parsed.select(F.inline(F.when(condition, one)))


REASON_ID = "id is not a whole number"


def with_id_type(parsed: DataFrame, id_columns: list[str], id_type: str = "string") -> DataFrame:
    """Keep ids as text (``'07'`` is not ``'7'``) or read them as bigint.

    With ``bigint`` an id that is not a whole number makes its line malformed.
    """
    if id_type == "string":
        return parsed
    if id_type != "bigint":
        raise ValueError(f"id_type must be 'string' or 'bigint', not {id_type!r}")
    out = parsed
    bad = F.lit(False)
    for c in id_columns:
        out = out.withColumn(c, F.when(F.col(c).rlike(r"^[+-]?[0-9]+$"), F.col(c).try_cast("bigint")))
        bad = bad | F.col(c).isNull()
    return out.withColumn("reason", F.coalesce(F.col("reason"), F.when(bad, F.lit(REASON_ID))))


def valid_rows(parsed: DataFrame, columns: list[str], on_malformed: str = "skip") -> DataFrame:
    """The valid lines' columns; ``on_malformed='error'`` fails on the first malformed line."""
    if on_malformed == "error":
        message = F.concat(F.lit("malformed line '"), F.col("line"), F.lit("': "), F.col("reason"))
        parsed = parsed.filter(F.assert_true(F.col("reason").isNull(), message).isNull())
    elif on_malformed != "skip":
        raise ValueError(f"on_malformed must be 'skip' or 'error', not {on_malformed!r}")
    return _keep_where(parsed, F.col("reason").isNull(), columns)


def malformed_rows(parsed: DataFrame) -> DataFrame:
    return _keep_where(parsed, F.col("reason").isNotNull(), ["line_id", "line", "reason"])


def read_text_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read text files as ``(line_id, line)``.

    With ``numbered`` the ids are 1-based line numbers in file order (files
    by path, then position in the file), so "the last line wins" rules can
    be applied after a distributed read. Numbering costs one small aggregate
    over the input splits (one row per split) and no shuffle of the lines.
    Without it the ids are unique but not consecutive, and no extra pass is
    made. Bytes that are not valid UTF-8 are replaced by U+FFFD.
    """
    if not numbered:
        return (spark.read.option("lineSep", "\n").text(path)
                .select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")))
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos")))
    splits = (raw.groupBy("_file", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")))
    # One row per input split: small and bounded by the number of splits.
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(order), F.lit(0)))
    return (raw.join(F.broadcast(offsets.drop("_n")), ["_file", "_block"])
            .select((F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("line_id"),
                    F.col("line")))


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write ``(line_id, line)`` as plain text files in line_id order.

    A range partitioning on line_id keeps part files in order, so reading them
    back with :func:`read_text_lines` restores the same numbering. Fails if
    the folder already exists.
    """
    (lines.repartitionByRange("line_id").sortWithinPartitions("line_id")
     .select("line").write.mode("errorifexists").text(path))
