"""Text line formats used between jobs, as Column expressions and readers.

Every exporter turns rows into one ``value`` string per line, and every
importer parses a ``value`` column from ``spark.read.text``. Nothing is
parsed on the driver; a format is a projection over distributed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise import schemas
from likewise.operators.sets import NULL_TOKEN
from likewise.sources.dictionaries import number_lines

TAB = "\t"


def _head_and_payload(value: Column) -> tuple[Column, Column]:
    """Split a line at its first tab; the payload is null when there is no tab."""
    parts = F.split(value, TAB, 2)
    return parts[0], F.get(parts, 1)


def _tokens(payload: Column, sep: str = " ") -> Column:
    """Non-empty tokens of a payload (an absent payload gives none)."""
    return F.filter(F.split(F.coalesce(payload, F.lit("")), sep), lambda t: t != "")


def write_lines(lines: DataFrame, path: str, num_files: int | None = None, sort_within: list | None = None) -> None:
    """Write a ``value`` column as text files.

    ``num_files`` repartitions (a shuffle, so upstream stages keep their
    parallelism) before writing; ``sort_within`` orders lines inside each file.
    """
    out = lines
    if num_files is not None:
        out = out.repartition(num_files)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    out.select("value").write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


# --- set tables -----------------------------------------------------------------


def app_sets_to_text(df: DataFrame) -> DataFrame:
    """``id<TAB>hash hash ...`` with hashes in decimal."""
    return df.select(F.concat(F.col("device_id"), F.lit(TAB), F.array_join("items", " ")).alias("value"))


def app_sets_from_text(lines: DataFrame) -> DataFrame:
    head, payload = _head_and_payload(F.col("value"))
    items = F.transform(_tokens(payload), lambda t: t.cast("bigint"))
    return lines.select(head.alias("device_id"), F.array_sort(F.array_distinct(items)).alias("items"))


def aoi_sets_to_text(df: DataFrame) -> DataFrame:
    """``id<TAB>label label ...``; an empty set is written as the token 'null'."""
    payload = F.when(F.size("items") == 0, F.lit(NULL_TOKEN)).otherwise(F.array_join("items", " "))
    return df.select(F.concat(F.col("device_id"), F.lit(TAB), payload).alias("value"))


def aoi_sets_from_text(lines: DataFrame) -> DataFrame:
    """Labels split on single spaces; empty tokens and 'null' are dropped, so a
    multi-word label comes back as its words."""
    head, payload = _head_and_payload(F.col("value"))
    items = F.filter(_tokens(payload), lambda t: t != NULL_TOKEN)
    return lines.select(head.alias("device_id"), F.array_sort(F.array_distinct(items)).alias("items"))


def model_sets_to_text(df: DataFrame) -> DataFrame:
    """``id<TAB>model$model...``."""
    return df.select(F.concat(F.col("device_id"), F.lit(TAB), F.array_join("items", "$")).alias("value"))


def model_sets_from_text(lines: DataFrame) -> DataFrame:
    """Names split on the literal '$', trimmed; an empty name is 'null'."""
    head, payload = _head_and_payload(F.col("value"))
    names = F.transform(F.split(F.coalesce(payload, F.lit("")), r"\$"), lambda t: F.trim(t))
    names = F.transform(names, lambda t: F.when(t == "", F.lit(NULL_TOKEN)).otherwise(t))
    return lines.select(head.alias("device_id"), F.array_sort(F.array_distinct(names)).alias("items"))


# --- counted apps -----------------------------------------------------------------

_COUNT_TOKEN = r"^[0-9]+c[0-9]+$"


def _count_tokens(counts: Column) -> Column:
    tokens = F.transform(counts, lambda c: F.concat(c["app"].cast("string"), F.lit("c"), c["n"].cast("string")))
    return F.array_join(tokens, " ")


def counted_apps_to_text(df: DataFrame) -> DataFrame:
    """``id<TAB>hash c n ...|hash c n ...``: installed counts, a pipe, launched counts."""
    return df.select(
        F.concat(
            F.col("device_id"),
            F.lit(TAB),
            _count_tokens(F.col("installed")),
            F.lit("|"),
            _count_tokens(F.col("launched")),
        ).alias("value")
    )


def _parse_counts(side: Column) -> Column:
    toks = _tokens(side)
    parsed = F.transform(
        toks,
        lambda t: F.struct(
            F.split(t, "c")[0].cast("bigint").alias("app"), F.split(t, "c")[1].cast("int").alias("n")
        ),
    )
    valid = F.forall(toks, lambda t: t.rlike(_COUNT_TOKEN))
    empty = F.array().cast(schemas.COUNTS)
    return F.when(valid, F.array_sort(parsed)).otherwise(empty)


def counted_apps_from_text(lines: DataFrame) -> DataFrame:
    """One bad token empties its whole list; an empty side is an empty list."""
    head, payload = _head_and_payload(F.col("value"))
    sides = F.split(F.coalesce(payload, F.lit("")), r"\|", 2)
    return lines.select(
        head.alias("device_id"),
        _parse_counts(sides[0]).alias("installed"),
        _parse_counts(F.get(sides, 1)).alias("launched"),
    )


# --- feature table, LibSVM, scores --------------------------------------------------


def features_to_text(df: DataFrame) -> DataFrame:
    """``id<TAB>f f f``."""
    return df.select(F.concat(F.col("device_id"), F.lit(TAB), F.array_join("features", " ")).alias("value"))


def features_from_text(lines: DataFrame) -> DataFrame:
    """A line without payload (or without a tab) has no features; order is kept."""
    head, payload = _head_and_payload(F.col("value"))
    feats = F.transform(_tokens(payload), lambda t: t.cast("int"))
    return lines.select(head.alias("device_id"), feats.alias("features"))


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    return features_from_text(spark.read.text(path))


def score_line() -> Column:
    """``id<TAB>score``; the score in Java's shortest exact decimal form."""
    return F.concat(F.col("device_id"), F.lit(TAB), F.col("score").cast("string"))


def scores_to_text(df: DataFrame) -> DataFrame:
    return df.select(score_line().alias("value"))


def scores_from_text(lines: DataFrame, keep: list[str] = ()) -> DataFrame:
    head, payload = _head_and_payload(F.col("value"))
    return lines.select(*keep, head.alias("device_id"), payload.cast("double").alias("score"))


# --- activity ------------------------------------------------------------------------


def timeline_to_text(df: DataFrame) -> DataFrame:
    """``id<TAB>entry,entry``; an entry is ``day|app:n app:n`` (``day|`` when empty)."""
    entry = F.transform(
        "timeline",
        lambda e: F.concat(
            e["day_index"].cast("string"),
            F.lit("|"),
            F.array_join(
                F.transform(
                    e["counts"], lambda c: F.concat(c["app"].cast("string"), F.lit(":"), c["n"].cast("string"))
                ),
                " ",
            ),
        ),
    )
    return df.select("device_id", F.concat(F.col("device_id"), F.lit(TAB), F.array_join(entry, ",")).alias("value"))


def _hours_text(hours: Column) -> Column:
    return F.array_join(F.transform(hours, lambda h: h.cast("string")), ",")


def app_hours_to_text(df: DataFrame, keep: list[str] = ()) -> DataFrame:
    """``id:app<TAB>h,h``; a null app name is written as 'null'."""
    key = F.concat(F.col("device_id"), F.lit(":"), F.coalesce(F.col("app_name"), F.lit(NULL_TOKEN)))
    return df.select(*keep, F.concat(key, F.lit(TAB), _hours_text(F.col("hours"))).alias("value"))


def app_hours_from_text(lines: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Lines without exactly two tab fields are dropped; the key is cut at its
    first ':'; the app 'null' is the null app."""
    parts = F.split(F.col("value"), TAB)
    kept = lines.where(F.size(parts) == 2).select(*keep, parts[0].alias("_key"), parts[1].alias("_hours"))
    key = F.split(F.col("_key"), ":", 2)
    app = F.get(key, 1)
    return kept.select(
        *keep,
        key[0].alias("device_id"),
        F.when(app == NULL_TOKEN, F.lit(None).cast("string")).otherwise(app).alias("app_name"),
        F.transform(_tokens(F.col("_hours"), ","), lambda h: h.cast("int")).alias("hours"),
    )


def device_hours_to_text(df: DataFrame, keep: list[str] = ()) -> DataFrame:
    """``id<TAB>h,h,h`` per device (repeats kept)."""
    return df.select(*keep, F.concat(F.col("device_id"), F.lit(TAB), _hours_text(F.col("hours"))).alias("value"))


# --- reports -----------------------------------------------------------------------------


def feature_report_lines(freq: DataFrame, records: DataFrame) -> DataFrame:
    """``(sort key, value)`` lines: the record count first, then ``f,n`` by count
    descending and feature ascending."""
    head = records.select(
        F.lit(0).alias("_part"), F.lit(None).cast("bigint").alias("_n"), F.lit(None).cast("int").alias("_f"),
        F.col("n").cast("string").alias("value"),
    )
    body = freq.select(
        F.lit(1).alias("_part"), F.col("n").alias("_n"), F.col("feature").alias("_f"),
        F.concat(F.col("feature").cast("string"), F.lit(","), F.col("n").cast("string")).alias("value"),
    )
    return head.unionByName(body)


def feature_report_order() -> list:
    return [F.col("_part"), F.col("_n").desc(), F.col("_f")]


def pair_report_lines(pairs: DataFrame) -> DataFrame:
    """``(a,b) n`` lines with their sort keys (count descending, then a, b)."""
    return pairs.select(
        "n", "feature_a", "feature_b",
        F.format_string("(%d,%d) %d", "feature_a", "feature_b", "n").alias("value"),
    )


def pair_report_order() -> list:
    return [F.col("n").desc(), F.col("feature_a"), F.col("feature_b")]


def numbered_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a folder of part files in file-name and line order, numbered from 1."""
    return number_lines(spark, path).select(F.col("line_no").cast("int"), F.col("line"))
