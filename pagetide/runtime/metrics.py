"""Aggregate metrics collected during a write, without an extra pass over the data."""

import uuid
from collections.abc import Mapping
from functools import lru_cache

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation


def observe_metrics(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an observation that holds ``metrics`` after an action.

    ``df.observe(Observation())`` would add a non-serializable field to the session, breaking every
    MLlib model fitted in it afterwards. To avoid that, the listener is held outside the session.
    """
    name = uuid.uuid4().hex
    observation = Observation(name)
    observation._jvm = SparkContext._jvm
    observation._jo = getattr(SparkContext._jvm, "org.apache.spark.sql.Observation")(
        name
    )
    _get_listener(df._jdf.sparkSession()).register(observation._jo, df._jdf)
    return (
        df.observe(name, *(value.alias(key) for key, value in metrics.items())),
        observation,
    )


@lru_cache(maxsize=32)
def _get_listener(session: JavaObject) -> JavaObject:
    """Return the session's cached listener. Each streaming query has its own session."""
    return getattr(
        SparkContext._jvm, "org.apache.spark.sql.classic.ObservationManager"
    )(session)
