"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from faultlens.plans import (
    causes,
    dashboard,
    feed,
    fleet,
    live,
    models,
    store,
    trace,
    workload,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return every public function of the query modules, keyed by name in definition order."""
    return {
        name: member
        for module in (
            live,
            feed,
            trace,
            store,
            dashboard,
            workload,
            fleet,
            causes,
            models,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
