"""Let-binding for Spark column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Inside a lambda, Spark would otherwise re-evaluate the expression at every reference.
    """
    return get(transform(array(value), lambda bound: func(bound)), 0)
