"""Scanning for secrets: a pattern proposes candidates, a random forest drops the false ones.

Candidates are long runs of letters, digits and ``+ / _ -`` with at least one
digit and one letter, and, whatever their length and characters, values assigned
to a name like ``password`` and passwords in URLs. The forest sees a candidate's
length, changes between kinds of characters, how much of it dictionary words
cover, the path of the document and the words before it. It learns from labelled
findings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_CHARS = 12
TREES = 30
# Characters before a candidate in which neighbouring words are looked for.
CONTEXT = 48

# Words that name credentials, and parts of paths that hold examples.
_NAMES = r"(?i)(pass|pwd|secret|token|key|auth|credential|bearer)"
_EXAMPLES = r"(?i)(test|example|sample|mock|doc|fixture)"
# A value after a credential's name and = or :, up to its closing quote or else to white space,
# without closing punctuation. The short look-behinds come first, as they rule out most places.
_ASSIGNED = (
    r"(?<=[=:\s\"'])(?<=[=:]\s{0,8}[\"']?)"
    rf"(?<={_NAMES}[\w.-]{{0,40}}[\"'\])]{{0,2}}\s{{0,8}}[=:]{{1,2}}\s{{0,8}}[\"']?)"
    r"(?:(?<=\")[^\"\r\n]++(?=\")|(?<=')[^'\r\n]++(?=')|[^\s\"'=:]\S*(?<![\"',;.)\]}])|[^\s\"'=:]\S*)"
)
_IN_URL = r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/]+(?=@)"
_RUN = (
    rf"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{{{MIN_CHARS}}})(?=[0-9+/_-]*+[A-Za-z])"
    r"[A-Za-z+/_-]*+[0-9][A-Za-z0-9+/_-]*+"
)
_CANDIDATE = f"{_ASSIGNED}|{_IN_URL}|{_RUN}"
# Lengths are summed up in groups of so many, since every step copies the sums of its group.
_GROUP = 256
# Common parts of identifiers that people read; the default dictionary.
DICTIONARY = (
    "the", "and", "ing", "tion", "ment", "able", "user", "name", "data", "file", "page", "item", "order", "test", "mail",
    "http", "www", "com", "org", "version", "build", "release", "image", "index", "table", "value", "number", "date",
)
FEATURES = ("n_chars", "kind_changes", "digit_share", "upper_share", "distinct_share", "word_share", "named", "named_before",
            "assigned", "example_path")


def _sums_before(lengths: Column, first: Column) -> Column:
    """For each length, ``first`` and all lengths before it."""
    sums = F.aggregate(lengths, F.array(first), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))
    return F.slice(sums, F.lit(1), F.size(lengths))


def _occurrences(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by a row for each candidate in it: secret, start (from 1) and the CONTEXT characters before.

    The text is cut at its candidates, so that its length counts once and not for each of them.
    """
    others = [c for c in docs.columns if c != "text"]
    cut = docs.select(
        *others, F.regexp_extract_all("text", F.lit(_CANDIDATE), F.lit(0)).alias("found"), F.split("text", _CANDIDATE).alias("gaps")
    )
    pieces = F.transform("found", lambda secret, i: F.length(F.get("gaps", i)) + F.length(secret))
    ends = F.transform("found", lambda secret, i: F.right(F.concat(F.get("gaps", i), secret), F.lit(CONTEXT)))
    groups = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("found") - 1) / _GROUP).cast("int")),
        lambda g: F.slice("pieces", g * _GROUP + 1, F.lit(_GROUP)),
    )
    totals = F.transform("groups", lambda group: F.aggregate(group, F.lit(0), lambda a, n: a + n))
    starts = F.flatten(F.zip_with("groups", _sums_before(F.col("totals"), F.lit(1)), _sums_before))

    def place(secret: Column, i: Column) -> Column:
        gap = F.get("gaps", i)
        earlier = F.slice("ends", F.greatest(i - CONTEXT + 1, F.lit(1)), F.least(i, F.lit(CONTEXT - 1)))
        before = F.right(F.concat(F.array_join(earlier, ""), F.right(gap, F.lit(CONTEXT))), F.lit(CONTEXT))
        return F.struct(secret.alias("secret"), (F.get("starts", i) + F.length(gap)).alias("start"), before.alias("before"))

    return (
        cut.filter(F.size("found") > 0)
        .withColumns({"pieces": pieces, "ends": ends})
        .withColumn("groups", groups)
        .withColumn("totals", totals)
        .withColumn("starts", starts)
        .select(*others, F.explode(F.transform("found", place)).alias("at"))
        .select(*others, "at.*")
    )


def candidates(docs: DataFrame, path: str = "source", dictionary: Sequence[str] = DICTIONARY) -> DataFrame:
    """All candidates of each whole text with their features, one row per occurrence.

    ``start`` is the place in the text, from 1. A null text has none; a null path
    is no example.
    """

    def share(pattern: str) -> Column:
        """Part of the candidate that the pattern matches."""
        rest = F.regexp_replace("secret", pattern, "")
        return 1 - F.length(rest) / F.length("secret")

    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("secret", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    near = F.regexp_extract("before", r"(\w+)\W*$", 1)
    columns = {
        "n_chars": F.length("secret"),
        "kind_changes": F.length(kinds) / F.length("secret"),
        "digit_share": share("[0-9]+"),
        "upper_share": share("[A-Z]+"),
        "distinct_share": F.size(F.array_distinct(F.split("secret", ""))) / F.least(F.length("secret"), F.lit(64)),
        "word_share": share(f"(?i)({'|'.join(dictionary)})"),
        "named": near.rlike(_NAMES),
        "named_before": F.col("before").rlike(_NAMES),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$"),
        "example_path": F.coalesce(F.col("path").rlike(_EXAMPLES), F.lit(False)),
    }
    others = [c for c in ("doc_id", "label") if c in docs.columns]
    return (
        _occurrences(docs.select(*others, "text", F.col(path).cast("string").alias("path")))
        .select(*others, "secret", "start", *[c.cast("double").alias(n) for n, c in columns.items()])
    )


def learn_secrets(findings: DataFrame, path: str = "source", seed: int = 7) -> PipelineModel:
    """Train on labelled findings: text (the finding with what stands before it), a path and label (1: a secret).

    Findings without a label or a candidate are not used.
    """
    rows = candidates(findings, path).filter("label IS NOT NULL").withColumn("label", F.col("label").cast("double"))
    steps = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        RandomForestClassifier(numTrees=TREES, maxDepth=6, seed=seed),
    ]
    return Pipeline(stages=steps).fit(rows)


def scan_documents(docs: DataFrame, model: PipelineModel, path: str = "source", threshold: float = 0.5) -> DataFrame:
    """Find secrets in whole texts: doc_id, start, length, secret_sha256 and score of each occurrence.

    The secret itself is not repeated in the result. Documents without any, and
    null texts, have no row; repeated documents have theirs again.
    """
    scored = model.transform(candidates(docs, path)).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.filter(F.col("score") >= threshold).select(
        "doc_id", "start", F.length("secret").alias("length"), F.sha2("secret", 256).alias("secret_sha256"), "score"
    )
