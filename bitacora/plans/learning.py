"""Spark ML models trained on the narratives. Predictive models are evaluated on a held-out year.

Words are hashed into a fixed number of features, so model size does not grow with the data. Duplicate
examples are aggregated into one weighted row before any iterative fit.
"""

import math
import sys
from typing import NamedTuple

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    lower,
    upper,
    when,
)

from bitacora.functions.text import words
from bitacora.operators.ordering import top_per_group
from bitacora.plans.terms import CORRECTIVE, PREVENTIVE, REPORT_YEAR, UNTYPED
from bitacora.storage import materialize

NUM_FEATURES = 1 << 14
# Training normally stops on convergence. This limit only guards against non-convergence, and hitting it is reported.
MAX_ITERATIONS = 1000
# Ridge penalty expressed as a number of examples: words seen less often have little effect on predictions.
PRIOR_EXAMPLES = 10
_MAX_EXPONENT = math.floor(math.log(sys.float_info.max))


class FitResult(NamedTuple):
    """The output rows and convergence status of an iterative fit."""

    rows: DataFrame
    iterations: int = 0

    @property
    def convergence(self) -> dict:
        """The iteration count and convergence flag, for reporting."""
        return {
            "iterations": self.iterations,
            "converged": self.iterations < MAX_ITERATIONS,
        }


def _with_word_features(
    df: DataFrame, features: int, output_col: str = "features"
) -> DataFrame:
    return HashingTF(
        inputCol="words", outputCol=output_col, numFeatures=features, binary=True
    ).transform(df)


def _with_predicted_probability(
    train_df: DataFrame, test_df: DataFrame, features: int, output_col: str
) -> DataFrame:
    """Fit naive Bayes on ``words`` and ``label`` in one pass, and add the probability of label 1 to ``test_df``.

    If the training data does not contain both labels, every row gets the Laplace-smoothed positive rate.
    """
    total, positives = train_df.selectExpr("count(*)", "count_if(label = 1)").first()
    if positives in (0, total):
        return test_df.withColumn(output_col, lit((positives + 1) / (total + 2)))
    model = NaiveBayes().fit(_with_word_features(train_df, features))
    return model.transform(_with_word_features(test_df, features)).withColumn(
        output_col, vector_to_array("probability")[1]
    )


def classify_visits(
    history: DataFrame, test_year: int = REPORT_YEAR, features: int = NUM_FEATURES
) -> DataFrame:
    """Predict the probability of corrective work from the narrative alone, for each visit outside the training set.

    The model is trained on labeled visits before the test year. It scores the unlabeled visits and the
    labeled ones from the test year onward, which :func:`visit_accuracy` uses for evaluation.
    """
    is_train = (F.year("fecha") < test_year) & (col("tipo") != UNTYPED)
    visit_key = ["workbook", "index_row", "row_no"]
    # "ß" uppercases to "SS", so normalize to uppercase to make scoring case-insensitive.
    tokens = words(upper(lower("reporte")))
    visits = materialize(
        history.select(
            *visit_key, "tipo", tokens.alias("words"), is_train.alias("trains")
        )
    )
    train_df = visits.filter("trains").select(
        "words", (col("tipo") == CORRECTIVE).cast("int").alias("label")
    )
    scored = _with_predicted_probability(
        train_df, visits.filter("NOT trains"), features, "p_corrective"
    )
    predicted = when(col("p_corrective") >= 0.5, CORRECTIVE).otherwise(PREVENTIVE)
    return scored.select(
        *visit_key, "tipo", "p_corrective", predicted.alias("predicted_tipo")
    )


def visit_accuracy(classified: DataFrame) -> dict:
    """Return the number of held-out labeled visits and the model's accuracy on them."""
    held_out = classified.filter(col("tipo") != UNTYPED)
    return (
        held_out.selectExpr(
            "count(*) AS held_out", "avg(int(tipo = predicted_tipo)) AS accuracy"
        )
        .first()
        .asDict()
    )


def _closed_before(year: int) -> Column:
    return isnotnull("repair_days") & (F.year("closed") < year)


def tokenize_orders(orders: DataFrame) -> DataFrame:
    """Return the orders with a ``words`` column holding the complaint's tokens plus one token for the unit."""
    tokens = array_append(words("problema"), concat_ws("=", lit("unit"), "servicio"))
    return orders.select(
        "site", "ot", "opened", "closed", "repair_days", tokens.alias("words")
    )


def estimate_repair_days(
    tokenized: DataFrame, test_year: int = REPORT_YEAR, features: int = NUM_FEATURES
) -> FitResult:
    """Predict repair days for orders opened from the test year onward, training on orders closed before it.

    The regression target is log-transformed so that outliers from mistyped years do not dominate the fit.
    """
    train_df = materialize(
        tokenized.filter(_closed_before(test_year))
        .groupBy("words")
        .agg(avg(log1p("repair_days")).alias("label"), count("*").alias("weight"))
    )
    test_df = tokenized.filter(F.year("opened") >= test_year)
    total_weight, min_label, max_label = train_df.selectExpr(
        "sum(weight)", "min(label)", "max(label)"
    ).first()
    if not total_weight or math.isclose(min_label, max_label):
        scored = test_df.withColumn("prediction", lit(min_label or 0.0))
        iterations = 0
    else:
        model = LinearRegression(
            weightCol="weight",
            regParam=PRIOR_EXAMPLES / total_weight,
            solver="l-bfgs",
            maxIter=MAX_ITERATIONS,
        ).fit(_with_word_features(train_df, features))
        scored = model.transform(_with_word_features(test_df, features))
        iterations = model.summary.totalIterations
    days = expm1(least(greatest("prediction", lit(0)), lit(_MAX_EXPONENT)))
    return FitResult(
        scored.select("site", "ot", "repair_days", days.alias("predicted_days")),
        iterations,
    )


def repair_days_error(
    estimates: DataFrame, tokenized: DataFrame, test_year: int = REPORT_YEAR
) -> dict:
    """Return the mean absolute error in ln(1 + days) for the model and for a training-median baseline."""
    median = (
        tokenized.filter(_closed_before(test_year))
        .select(F.median("repair_days"))
        .first()[0]
        or 0.0
    )
    errors = estimates.selectExpr(
        "count(repair_days) AS held_out",
        "avg(abs(log1p(predicted_days) - log1p(repair_days))) AS error",
        f"avg(abs(log1p({median}) - log1p(repair_days))) AS error_of_median",
    )
    return errors.first().asDict()


def cluster_complaints(
    orders: DataFrame,
    num_clusters: int = 10,
    seed: int = 0,
    features: int = NUM_FEATURES,
) -> FitResult:
    """Cluster the orders that have a complaint with k-means, returning their ``words`` and ``cluster_no``.

    If there are fewer distinct complaints than clusters, some cluster numbers are unused.
    """

    def with_unit_vectors(df: DataFrame) -> DataFrame:
        return Normalizer(inputCol="marks", outputCol="features").transform(
            _with_word_features(df, features, "marks")
        )

    complaints = materialize(
        orders.select("site", "ot", words("problema").alias("words"))
    ).filter("size(words) > 0")
    train_df = materialize(complaints.groupBy("words").agg(count("*").alias("weight")))
    if train_df.isEmpty():
        return FitResult(complaints.withColumn("cluster_no", lit(0)).limit(0))
    # Spark's block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters, maxIter=MAX_ITERATIONS, tol=1e-3, seed=seed, solver="row"
    )
    model = (
        k_means.setWeightCol("weight")
        .setPredictionCol("cluster_no")
        .fit(with_unit_vectors(train_df))
    )
    clustered = model.transform(with_unit_vectors(complaints)).select(
        *complaints.columns, "cluster_no"
    )
    return FitResult(materialize(clustered), model.summary.numIter)


def with_cluster_sizes(clustered: DataFrame) -> DataFrame:
    """Add ``cluster_size``. The broadcast side of the join has only one row per cluster."""
    sizes = clustered.groupBy("cluster_no").agg(count("*").alias("cluster_size"))
    return clustered.join(broadcast(sizes), "cluster_no")


def telling_words(clustered: DataFrame, k: int = 10) -> DataFrame:
    """Return each cluster's top ``k`` keywords: words that are frequent within it and rare outside it."""
    word_counts = (
        clustered.withColumn("word", explode("words"))
        .groupBy("cluster_no", "cluster_size", "word")
        .count()
    )
    exclusivity = col("count") / F.sum("count").over(Window.partitionBy("word"))
    scored = word_counts.withColumn(
        "score", col("count") / col("cluster_size") * exclusivity
    )
    top_words = top_per_group(
        scored, ["cluster_no"], [desc("score"), "word"], k, "word_rank"
    )
    return top_words.selectExpr(
        "cluster_no", "word_rank", "word", "count AS orders", "score"
    )
