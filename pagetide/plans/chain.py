"""End-to-end pipeline from raw requests to published models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pagetide.ml.models import ModelSpec
from pagetide.operators.addresses import with_country
from pagetide.operators.traffic import standard_reports
from pagetide.plans.ingest import Ingester
from pagetide.plans.training import (
    COMPLETION_MARKER,
    MODELS,
    PublishedModel,
    migrate_and_train,
)
from pagetide.runtime.folders import Folder
from pagetide.runtime.journal import VersionedOutput
from pagetide.sources.stores import LogStore
from pagetide.streaming.alerts import log_alerts
from pagetide.streaming.runner import Checkpoint, await_streams


def requests_to_models(
    raw: DataFrame,
    objects: DataFrame,
    store: LogStore,
    output_dir: Folder,
    specs: Sequence[ModelSpec] = MODELS,
) -> list[PublishedModel]:
    """Ingest the requests, log their alerts, report on traffic, migrate, train and publish.

    Every step is idempotent: repeating the call resumes an interrupted run and is a no-op after
    completion. For the next batch, use the same store and a new ``output_dir``.
    """
    if not (output_dir / COMPLETION_MARKER).exists():
        Ingester(store, objects).ingest(raw)
        _log_new_alerts(store)
        report = VersionedOutput(output_dir / "traffic_report")
        report.publish_once(
            lambda staging: report_traffic(store).write.parquet(staging.path)
        )
    return migrate_and_train(store, output_dir, specs)


def report_traffic(store: LogStore) -> DataFrame:
    """Build the standard reports from a store's request log, before or after migration."""
    return standard_reports(
        with_country(store.requests.read(), store.ip_country.read())
    )


def _log_new_alerts(store: LogStore) -> None:
    if store.alerts.load_count():
        root = store.folder.path
        checkpoint = Checkpoint(f"{root}/checkpoints/alert_log")
        messages = store.alerts.read_stream()
        await_streams(
            *log_alerts(
                messages, f"{root}/alert_log", f"{root}/rejected_alerts", checkpoint
            )
        )
