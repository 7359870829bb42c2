"""Render model evaluation results as a plain-text report."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_position, coalesce, col, format_string, get, lit

from pagetide.functions.text import escape_line_breaks
from pagetide.ml.evaluation import METRIC_COLUMNS
from pagetide.ml.models import ModelSpec
from pagetide.runtime.literals import create_local_df
from pagetide.schemas import INT, STRING, schema_of

# Labels of the aggregate rows that follow the per-class rows in the scores table.
_AGGREGATE_ROW_LABELS = {
    "accuracy": "accuracy",
    "macro": "macro mean",
    "weighted": "weighted mean",
}
_SCORES_HEADER = "  precision  recall    f1       support  class"
_SCORES_ROW_FORMAT = "  %9.2f  %6.2f  %4.2f  %12d  %s"


@dataclass(frozen=True)
class TrainingSummary:
    """Metrics for one training run. ``accuracy`` is None if the train or test set was empty."""

    model: str
    train_rows: int
    test_rows: int
    class_count: int
    accuracy: float | None
    training_seconds: float
    importances: dict[str, float]


def render_report(
    spec: ModelSpec, summary: TrainingSummary, scores: DataFrame, sample: Sequence[Row]
) -> DataFrame:
    """Render the summary, full classification report and sample predictions as ordered lines."""
    header = _format_summary(spec, summary)
    footer = []
    if sample:
        header += ["Scores by class", "", _SCORES_HEADER]
        table = _align_columns([list(sample[0].asDict()), *sample])
        footer = ["", f"The first {len(sample)} test predictions", "", *table]
    static_lines = [
        *enumerate(header, -len(header)),
        *enumerate(footer, len(_AGGREGATE_ROW_LABELS) + 1),
    ]
    static_df = create_local_df(
        scores.sparkSession, static_lines, schema_of(order=INT, line=STRING)
    )

    order = array_position(lit(list(_AGGREGATE_ROW_LABELS)), col("row_kind")).cast(
        "int"
    )
    # Quote the labels because some differ only in whitespace.
    quoted_label = format_string("'%s'", escape_line_breaks(col("label")))
    row_label = coalesce(
        get(lit(list(_AGGREGATE_ROW_LABELS.values())), order - 1), quoted_label
    )
    line = format_string(_SCORES_ROW_FORMAT, *METRIC_COLUMNS, "support", row_label)
    score_lines = scores.select(order.alias("order"), "label", line.alias("line"))
    lines = score_lines.unionByName(static_df, allowMissingColumns=True)
    return lines.orderBy("order", "label").select("line")


def _format_summary(spec: ModelSpec, summary: TrainingSummary) -> list[str]:
    settings = spec.settings
    model_type = (
        f"random forest of {settings.trees} trees"
        if settings.trees > 1
        else "decision tree"
    )
    depth = (
        "unpruned"
        if settings.max_depth is None
        else f"depth at most {settings.max_depth}"
    )
    accuracy = "not measured" if summary.accuracy is None else f"{summary.accuracy:.2%}"
    sections = {
        f"Predicting {spec.label} from {', '.join(spec.inputs)}": [
            ("Method", f"{model_type}, {depth}, seed {settings.seed}"),
            ("Samples", summary.train_rows + summary.test_rows),
            ("Training rows", summary.train_rows),
            ("Test rows", summary.test_rows),
            ("Classes", summary.class_count),
            ("Test accuracy", f"{accuracy} (target {spec.target_accuracy:.0%})"),
            ("Training time", f"{summary.training_seconds:.2f} s"),
        ],
        "Feature importances": [
            (name, f"{v:.4f}") for name, v in summary.importances.items()
        ],
    }
    blocks = [
        [title, "", *_align_columns(rows), ""]
        for title, rows in sections.items()
        if rows
    ]
    return [line for block in blocks for line in block]


def _align_columns(rows: Iterable[Sequence]) -> list[str]:
    cells = [[" ".join(str(value).splitlines()) for value in row] for row in rows]
    widths = [max(map(len, column)) for column in zip(*cells, strict=True)]
    return ["  " + "  ".join(map(str.ljust, row, widths)).rstrip() for row in cells]
