"""Loaders for the text dictionaries, the model weights and uploaded id lists.

Dictionaries arrive as numbered lines ``(line_no, line)``; line order is data,
because for a key on several lines the latest line wins. Raw text files are
numbered by :func:`number_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.operators.ranking import with_position


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files, untrimmed, one row each (``value``).

    A line ends at a line feed, a carriage return or both, so a trailing
    carriage return is not part of the value; all other characters are kept.
    """
    return spark.read.text(path)


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``(line_no, line)``, numbered 1.. in file and line order.

    Order is taken from the file path, the split's start offset and an id
    taken at the scan, which follows line order within a split.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    numbered = with_position(raw, [F.col("_file"), F.col("_block"), F.col("_seq")], "line_no")
    return numbered.select(F.col("line_no").cast("bigint"), "line")


def _fields(line: Column, pattern: str, at_least: int, what: str) -> Column:
    parts = F.split(line, pattern)
    return F.when(F.size(parts) >= at_least, parts).otherwise(
        F.raise_error(F.concat(F.lit(f"{what}: expected {at_least} fields in line: "), line))
    )


def _ints(text: Column) -> Column:
    """Space-separated integers, in written order."""
    return F.transform(F.split(text, " "), lambda t: t.cast("int"))


def _latest(parsed: DataFrame) -> DataFrame:
    """One row per key: the features of the line with the largest line_no."""
    return parsed.groupBy("key").agg(F.max_by("features", "line_no").alias("features"))


def parse_app_tag_dictionary(lines: DataFrame) -> DataFrame:
    """``hash,tag tag ...`` -> ``key bigint, features array<int>``; extra fields ignored."""
    f = _fields(F.col("line"), ",", 2, "app tag dictionary")
    parsed = lines.select(
        "line_no", f[0].cast("bigint").alias("key"), _ints(f[1]).alias("features")
    )
    return _latest(parsed)


def parse_aoi_dictionary(lines: DataFrame) -> DataFrame:
    """``label,index`` -> ``key string, features array<int>``; the label is untouched.

    The key ``null`` holds the index for devices with no real label.
    """
    f = _fields(F.col("line"), ",", 2, "place dictionary")
    parsed = lines.select("line_no", f[0].alias("key"), _ints(f[1]).alias("features"))
    return _latest(parsed)


def parse_model_dictionary(lines: DataFrame) -> DataFrame:
    """``model<TAB>tag tag`` -> ``key string, features array<int>``."""
    f = _fields(F.col("line"), "\t", 2, "model dictionary")
    parsed = lines.select("line_no", f[0].alias("key"), _ints(f[1]).alias("features"))
    return _latest(parsed)


def parse_top_app_dictionary(lines: DataFrame) -> DataFrame:
    """``rank<ws>name<ws>hash`` split on runs of blanks -> ``key bigint, features [rank]``."""
    f = _fields(F.col("line"), r"[ \t]+", 3, "top-app dictionary")
    parsed = lines.select(
        "line_no",
        f[2].cast("bigint").alias("key"),
        F.array(f[0].cast("int")).alias("features"),
    )
    return _latest(parsed)


def parse_model_weights(lines: DataFrame) -> DataFrame:
    """Line n holds the weight of feature n -> ``feature int, weight double``.

    Leading and trailing blanks are ignored; a line that is not a number fails
    the job (ANSI cast).
    """
    return lines.select(
        F.col("line_no").cast("int").alias("feature"),
        F.trim(F.col("line")).cast("double").alias("weight"),
    )


def max_feature_index(*dictionaries: DataFrame) -> DataFrame:
    """One row ``n_features``: the largest index in the given dictionaries."""
    parts = [d.select(F.explode("features").alias("f")) for d in dictionaries]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.agg(F.max("f").alias("n_features"))
