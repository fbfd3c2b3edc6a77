"""Plan discovery for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripyard.plans import (
    audits,
    database,
    estimates,
    files,
    lake,
    reissues,
    reports,
    staging,
    streams,
    tips,
    warehouse,
    zones,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reports,
    zones,
    audits,
    estimates,
    files,
    lake,
    staging,
    database,
    warehouse,
    reissues,
    tips,
    streams,
)


def all_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
