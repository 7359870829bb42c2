"""Drift monitoring: score saved models on new traffic to detect when they need retraining."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit
from pyspark.sql.types import BooleanType, DateType

from pagetide.functions.timestamps import to_utc_date
from pagetide.ml.features import MODEL_COLUMNS, has_address_and_country
from pagetide.ml.forest import EmptyTrainingSetError
from pagetide.ml.models import Model, ModelSpec
from pagetide.operators.requests import is_get, deduplicate_requests, parse
from pagetide.runtime.folders import Folder
from pagetide.runtime.literals import create_local_df
from pagetide.runtime.scratch import Snapshot
from pagetide.runtime.session import run_concurrently
from pagetide.schemas import DOUBLE, LONG, STRING, schema_of

DAILY_ACCURACY_SCHEMA = schema_of(
    model=STRING,
    log_date=DateType(),
    request_count=LONG,
    accuracy=DOUBLE,
    retrain=BooleanType(),
)


def load_or_train_models(
    specs: Sequence[ModelSpec], rows: DataFrame, folder: Folder
) -> list[Model]:
    """Load the models in ``folder``. Missing ones are trained, or skipped if they have no data."""

    def load_or_train(spec: ModelSpec) -> Model | None:
        with suppress(EmptyTrainingSetError):
            return Model.saved(spec, rows, folder)

    models = run_concurrently(
        folder.spark, *(partial(load_or_train, spec) for spec in specs)
    )
    return [model for model in models if model]


def daily_accuracy(
    models: Sequence[Model],
    raw_logs: DataFrame,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute ``accuracy`` and a ``retrain`` flag per model and UTC day of GET requests.

    ``retrain`` is true when accuracy is below the model's entry in ``thresholds``, which defaults
    to the target accuracy in its spec.
    """
    log_date = to_utc_date(col("received_at")).alias("log_date")
    columns = [name for name in MODEL_COLUMNS if name != "id"]
    requests = Snapshot(
        deduplicate_requests(parse(raw_logs).filter(is_get()), log_date, *columns)
    ).rows.filter(has_address_and_country())

    def evaluate_model(model: Model) -> DataFrame:
        label_col = model.spec.label
        threshold = (thresholds or {}).get(label_col, model.spec.target_accuracy)
        accuracy = avg((col("predicted") == col(label_col)).cast("int"))
        predictions = model.predict(model.spec.eligible(requests))
        by_day = predictions.groupBy(lit(label_col), "log_date")
        return by_day.agg(count("*"), accuracy, accuracy < threshold)

    empty_df = create_local_df(raw_logs.sparkSession, [], DAILY_ACCURACY_SCHEMA)
    return reduce(DataFrame.union, map(evaluate_model, models), empty_df)
