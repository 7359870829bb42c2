"""Models that predict a client's country from its IP address and income from its other fields."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from pagetide.ml.features import (
    ENCODED_FEATURES,
    OCTET_COLUMNS,
    SEED,
    encode,
    save_category_codes,
    load_category_codes,
    with_income,
    with_octets,
)
from pagetide.ml.forest import Forest, ForestSettings
from pagetide.operators.joins import skew_aware_join
from pagetide.runtime.folders import Folder
from pagetide.runtime.journal import VersionedOutput
from pagetide.runtime.scratch import Snapshot


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class ModelSpec:
    """A model's label, features and training configuration.

    Attributes:
        label: the column to predict, also used as the model name.
        inputs: the request log columns used for prediction.
        features: the integer feature columns passed to the trees.
        settings: the forest hyperparameters.
        target_accuracy: the expected accuracy on the test set.
        coded: maps each string input to the name of its ordinal-encoded feature.
        derive: adds features computed only from a row's inputs.
        eligible: filters to rows whose label is usable for training.
    """

    label: str
    inputs: tuple[str, ...]
    features: tuple[str, ...]
    settings: ForestSettings
    target_accuracy: float
    coded: Mapping[str, str] = field(default_factory=dict)
    derive: Callable[[DataFrame], DataFrame] = _identity
    eligible: Callable[[DataFrame], DataFrame] = _identity


COUNTRY_MODEL_SPEC = ModelSpec(
    label="country",
    inputs=("client_ip",),
    features=OCTET_COLUMNS,
    settings=ForestSettings(seed=SEED),
    target_accuracy=0.99,
    derive=with_octets,
)

INCOME_MODEL_SPEC = ModelSpec(
    label="income",
    inputs=(*ENCODED_FEATURES, "is_banned"),
    features=(*ENCODED_FEATURES.values(), "is_banned"),
    settings=ForestSettings(
        trees=100,
        max_depth=20,
        features_per_split=2,
        bootstrap=True,
        rows_per_tree=10_000,
        seed=SEED,
    ),
    target_accuracy=0.40,
    coded=ENCODED_FEATURES,
    eligible=with_income,
)


class Model:
    """A trained model stored in a folder, with the category codes used to encode its features."""

    def __init__(self, spec: ModelSpec, folder: Folder):
        self.spec = spec
        self._folder = folder
        self._forest = Forest(folder)

    @classmethod
    def fit(
        cls,
        spec: ModelSpec,
        rows: DataFrame,
        folder: Folder,
        train_filter: Column | None = None,
    ) -> "Model":
        """Train on the rows matching ``train_filter`` (all by default) and save the model.

        Category codes are built from all rows, so held-out values also get an ordinal code.
        """
        weight = count_if(lit(True) if train_filter is None else train_filter).alias(
            "weight"
        )
        label = col(spec.label).alias("label")
        with Snapshot(rows.groupBy(*spec.inputs, label).agg(weight)) as examples:
            if spec.coded:
                save_category_codes(examples.rows, list(spec.coded), folder / "codes")
            train_df = _with_features(spec, examples.rows.filter("weight > 0"), folder)
            Forest.fit(train_df, spec.features, spec.settings, folder)
        return cls(spec, folder)

    @classmethod
    def saved(cls, spec: ModelSpec, rows: DataFrame, parent: Folder) -> "Model":
        """Load the model under ``parent``, first training it on all eligible rows if missing."""
        output = VersionedOutput(parent / f"{spec.label}_model")
        return cls(
            spec, output.publish_once(partial(cls.fit, spec, spec.eligible(rows)))
        )

    @property
    def importances(self) -> dict[str, float]:
        """Normalized impurity-based feature importances, in descending order."""
        input_names = {feature: column for column, feature in self.spec.coded.items()}
        importances = {
            input_names.get(name, name): v
            for name, v in self._forest.importances.items()
        }
        return dict(sorted(importances.items(), key=lambda item: (-item[1], item[0])))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``predicted`` column, scoring each distinct input only once."""
        input_cols = list(self.spec.inputs)
        features_df = _with_features(
            self.spec, rows.select(input_cols).distinct(), self._folder
        )
        with Snapshot(features_df) as snapshot:
            predictions = Snapshot(
                self._forest.predict(snapshot).select(*input_cols, "predicted")
            )
        return skew_aware_join(rows, predictions, input_cols).select(
            *rows.columns, "predicted"
        )


def _with_features(spec: ModelSpec, rows: DataFrame, folder: Folder) -> DataFrame:
    if spec.coded:
        rows = encode(rows, load_category_codes(folder / "codes"), spec.coded)
    return spec.derive(rows)
