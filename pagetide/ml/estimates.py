"""Holdout evaluation and imputation: train on part of the log and predict the remaining rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct

from pagetide.functions.text import is_blank
from pagetide.ml.evaluation import class_scores, with_correct_flag
from pagetide.ml.features import OCTET_COLUMNS, is_held_out, is_ipv4
from pagetide.ml.forest import EmptyTrainingSetError
from pagetide.ml.models import COUNTRY_MODEL_SPEC, INCOME_MODEL_SPEC, Model, ModelSpec
from pagetide.runtime.folders import Folder
from pagetide.runtime.literals import create_local_df
from pagetide.runtime.scratch import create_scratch_folder
from pagetide.schemas import DOUBLE, INT, STRING, schema_of


def try_fit(
    spec: ModelSpec, rows: DataFrame, is_train: Column, folder: Folder | None = None
) -> Model | None:
    """Fit a model on the rows matching ``is_train``, or return None if there are none."""
    try:
        return Model.fit(
            spec, rows, folder or create_scratch_folder(rows.sparkSession), is_train
        )
    except EmptyTrainingSetError:
        return None


class HoldoutEvaluation:
    """Train and evaluate a model on an 80/20 train/test split.

    If the training set is empty, ``model`` is None and the predictions, scores and importances are
    all empty.
    """

    def __init__(self, spec: ModelSpec, rows: DataFrame, folder: Folder | None = None):
        self.spec = spec
        self.rows = spec.eligible(rows)
        self.model = try_fit(spec, self.rows, ~is_held_out(), folder)

    def predictions(self, test_df: DataFrame | None = None) -> DataFrame:
        """Return ``id``, any ``octets``, ``actual``, ``predicted`` and ``correct`` per test row.

        Pass a materialized copy of the held-out rows as ``test_df`` to avoid recomputing them.
        """
        scored = _predict(
            self.model, self.rows.filter(is_held_out()) if test_df is None else test_df
        )
        extra_cols = (
            [concat_ws(".", *OCTET_COLUMNS).alias("octets")]
            if self.spec.features == OCTET_COLUMNS
            else []
        )
        actual = col(self.spec.label).alias("actual")
        return with_correct_flag(
            self.spec.derive(scored).select("id", *extra_cols, actual, "predicted")
        )

    def class_scores(self) -> DataFrame:
        """Return per-class test metrics, including labels that are absent from the test set."""
        labels = self.rows.select(self.spec.label) if self.model else None
        return class_scores(self.predictions(), labels).withColumnRenamed(
            "label", self.spec.label
        )

    def importances(self) -> DataFrame:
        """Return the features ranked by importance."""
        importances = self.model.importances if self.model else {}
        ranked = [
            (*item, rank) for rank, item in enumerate(importances.items(), start=1)
        ]
        schema = schema_of(feature=STRING, importance=DOUBLE, place=INT)
        return create_local_df(self.rows.sparkSession, ranked, schema)


def impute_missing_incomes(
    rows: DataFrame, spec: ModelSpec = INCOME_MODEL_SPEC
) -> DataFrame:
    """Return the rows with a blank income, adding ``predicted`` from a model fit on the rest."""
    is_missing = is_blank(col("income"))
    return _predict(try_fit(spec, rows, ~is_missing), rows.filter(is_missing))


def predict_held_out_addresses(
    rows: DataFrame, spec: ModelSpec = COUNTRY_MODEL_SPEC
) -> DataFrame:
    """Split by IPv4 address and predict the most frequent country of each held-out address.

    A row-level split leaks addresses into both sets and measures memorization. A grouped split
    measures how well the tree has learned each country's IP ranges.
    """
    rows = rows.filter(is_ipv4(col("client_ip")))
    is_test = is_held_out("client_ip")
    test_addresses = (
        rows.filter(is_test)
        .groupBy("client_ip", "country")
        .count()
        .groupBy("client_ip")
        .agg(
            F.sum("count").alias("request_count"),
            F.min(struct(-col("count"), "country"))["country"].alias("actual"),
        )
    )
    return _predict(try_fit(spec, rows, ~is_test), test_addresses)


def _predict(model: Model | None, rows: DataFrame) -> DataFrame:
    return (
        model.predict(rows) if model else rows.withColumn("predicted", lit("")).limit(0)
    )
