"""Classification metrics for DataFrames with ``actual`` and ``predicted`` label columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from pagetide.operators.joins import skew_aware_join

METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")
SAMPLE_SIZE = 100


def with_correct_flag(predictions: DataFrame) -> DataFrame:
    """Add a ``correct`` column containing 'YES' or 'NO'."""
    return predictions.withColumn("correct", when(_is_correct(), "YES").otherwise("NO"))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the prediction count, correct count and accuracy."""
    return predictions.agg(
        count("*").alias("row_count"),
        count_if(_is_correct()).alias("correct_count"),
        avg(_is_correct().cast("int")).alias("accuracy"),
    )


def sample_predictions(predictions: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Return the predictions with the smallest IDs as a sample for inspection."""
    return predictions.orderBy("id").limit(size)


def class_scores(predictions: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Compute counts, precision, recall and F1 per ``label``, treating 0/0 as 0.

    Returns one row per label found in ``actual``, ``predicted`` or the single-column ``labels``.
    """
    is_actual = col("side") == "actual"

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    confusion = (
        predictions.groupBy("actual", "predicted")
        .count()
        .withColumn("hit", _is_correct())
    )
    unpivoted = confusion.unpivot(
        ["count", "hit"], ["actual", "predicted"], "side", "label"
    )
    if labels is not None:
        unpivoted = unpivoted.unionByName(
            labels.toDF("label"), allowMissingColumns=True
        )
    counts = unpivoted.groupBy("label").agg(
        count_where(is_actual).alias("support"),
        count_where(~is_actual).alias("predicted_count"),
        count_where(is_actual & col("hit")).alias("correct_count"),
    )
    correct, support, predicted = map(
        col, ["correct_count", "support", "predicted_count"]
    )
    return counts.withColumns(
        {
            "precision_score": _safe_divide(correct, predicted),
            "recall_score": _safe_divide(correct, support),
            "f1_score": _safe_divide(2 * correct, support + predicted),
        }
    )


def class_report(predictions: DataFrame) -> DataFrame:
    """Report per-class metrics, their 'macro' and 'weighted' averages, and overall 'accuracy'."""
    row_kind = col("row_kind")
    row_kinds = explode(lit(["class", "macro", "weighted", "accuracy"]))

    def aggregate_metric(metric: str) -> Column:
        weighted_sum = F.sum(col(metric) * col("support"))
        return (
            when(row_kind == "weighted", _safe_divide(weighted_sum, F.sum("support")))
            .when(
                row_kind == "accuracy",
                _safe_divide(F.sum("correct_count"), F.sum("support")),
            )
            .otherwise(avg(metric))
        )

    return (
        class_scores(predictions)
        .withColumn("row_kind", row_kinds)
        .groupBy(
            "row_kind",
            when(row_kind == "class", col("label")).otherwise("").alias("label"),
        )
        .agg(
            *[aggregate_metric(metric).alias(metric) for metric in METRIC_COLUMNS],
            F.sum("support").alias("support")
        )
    )


def predict_from_lookup(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join client-reported countries (``actual``) with IP lookup results (``predicted``)."""
    is_valid = "client_ip != '' AND country != ''"
    actuals = requests.filter(is_valid).select(
        "id", "client_ip", col("country").alias("actual")
    )
    predictions = lookup.filter(is_valid).select(
        "client_ip", col("country").alias("predicted")
    )
    return skew_aware_join(actuals, predictions, "client_ip", "inner")


def _is_correct() -> Column:
    return col("actual") == col("predicted")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
