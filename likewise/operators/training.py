"""Learning per-feature linear weights for look-alike scoring.

Two learners produce weights in the scorer's form (a sum of per-feature
weights, no intercept -- a constant does not change any ranking):

* :func:`logistic_weights`: L2-regularised logistic regression from Spark
  MLlib. Feature lists become sparse binary vectors inside the JVM
  (``CountVectorizer``), and L-BFGS aggregates its gradients over all
  partitions every iteration. The default learner.
* :func:`naive_bayes_weights`: Bernoulli naive Bayes as a linear scorer. For
  feature f with seed rate p_f and non-seed rate q_f (Laplace-smoothed) the
  weight is ``log(p_f / q_f) - log((1 - p_f) / (1 - q_f))``. One aggregation,
  no iterations; cheaper but usually ranks less well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from likewise.functions.hashing import salted_bucket
from likewise.operators.joins import lookup_join


def label_seeds(features: DataFrame, seed_lines: DataFrame) -> DataFrame:
    """``device_id, features, label``: label 1 iff the id equals a seed line exactly."""
    seeds = seed_lines.select(F.col("value").alias("device_id")).distinct().withColumn("_seed", F.lit(1))
    return lookup_join(features, seeds, "device_id", "left").select(
        "device_id", "features", F.coalesce("_seed", F.lit(0)).alias("label")
    )


def split_holdout(
    examples: DataFrame, salt: str = "h", buckets: int = 10, held: int = 3
) -> tuple[DataFrame, DataFrame]:
    """(fit rows, held-out rows): a row is held out iff H(salt ':' id) mod buckets < held."""
    out = salted_bucket(f"{salt}:", "device_id", buckets) < held
    return examples.where(~out), examples.where(out)


def naive_bayes_weights(examples: DataFrame, n_features: int, smoothing: float = 1.0) -> DataFrame:
    """``feature, weight`` for features 1..n_features; unseen features weigh 0."""
    spark: SparkSession = examples.sparkSession
    a = float(smoothing)
    # One extra null token per row: its group holds the class sizes, so one
    # aggregation yields both; the window then spreads them over the result,
    # which has one row per distinct feature.
    tokens = examples.select(
        "label", F.explode(F.concat(F.array(F.lit(None).cast("int")), F.col("features"))).alias("feature")
    )
    counts = tokens.groupBy("feature").agg(
        F.sum("label").cast("double").alias("pos"), F.sum(1 - F.col("label")).cast("double").alias("neg")
    )
    whole = Window.partitionBy()
    counts = counts.select(
        "feature",
        "pos",
        "neg",
        F.max(F.when(F.col("feature").isNull(), F.col("pos"))).over(whole).alias("n_pos"),
        F.max(F.when(F.col("feature").isNull(), F.col("neg"))).over(whole).alias("n_neg"),
    ).where(F.col("feature").isNotNull())
    p = (F.col("pos") + a) / (F.col("n_pos") + 2 * a)
    q = (F.col("neg") + a) / (F.col("n_neg") + 2 * a)
    fitted = counts.select("feature", (F.log(p / q) - F.log((1 - p) / (1 - q))).alias("weight"))
    every = spark.range(1, n_features + 1).select(F.col("id").cast("int").alias("feature"))
    return every.join(fitted, "feature", "left").select(
        "feature", F.coalesce("weight", F.lit(0.0)).cast("double").alias("weight")
    )


def logistic_weights(
    examples: DataFrame, n_features: int, reg_param: float = 0.01, max_iter: int = 50
) -> DataFrame:
    """``feature, weight`` for features 1..n_features from logistic regression.

    The vocabulary and the coefficient vector hold one value per distinct
    feature, a size bounded by the feature index space, so they come back to
    the driver as the model object itself; the examples never do.
    """
    spark: SparkSession = examples.sparkSession
    tokens = examples.select(
        F.col("label").cast("double").alias("label"),
        F.transform("features", lambda f: f.cast("string")).alias("_tokens"),
    )
    vectorizer = CountVectorizer(inputCol="_tokens", outputCol="_x", binary=True, vocabSize=max(1, n_features)).fit(tokens)
    model = LogisticRegression(
        featuresCol="_x", labelCol="label", regParam=reg_param, elasticNetParam=0.0,
        standardization=False, maxIter=max_iter,
    ).fit(vectorizer.transform(tokens))
    pairs = [(int(f), float(w)) for f, w in zip(vectorizer.vocabulary, model.coefficients.toArray())]
    fitted = spark.createDataFrame(pairs, "feature int, weight double")
    every = spark.range(1, n_features + 1).select(F.col("id").cast("int").alias("feature"))
    return every.join(fitted, "feature", "left").select(
        "feature", F.coalesce("weight", F.lit(0.0)).cast("double").alias("weight")
    )


def label_installs(features: DataFrame, app_rows: DataFrame, app: int, cutoff: dt.date) -> DataFrame:
    """Label devices by whether they took up an app after a cut-off day: ``device_id, features, label``.

    ``app_rows`` has ``device_id, day, items``. Kept are the devices of the feature
    table that had the app on no day up to the cut-off and have any apps later;
    the label is 1 if the app is among these.
    """
    later, has = F.col("day") > F.lit(cutoff), F.array_contains("items", F.lit(app).cast("bigint"))
    seen = app_rows.groupBy("device_id").agg(
        F.max(later).alias("_seen"), F.max(later & has).cast("int").alias("label"), F.max(~later & has).alias("_before")
    )
    return features.join(seen.where("_seen AND NOT _before"), "device_id").select("device_id", "features", "label")
