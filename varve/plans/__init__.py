"""Predefined queries over a directory of raw tables.

A plan is a function of ``(spark, data_dir)`` that returns a DataFrame with a flat schema. Plans that run jobs
write their tables to a new database under the session's checkpoint directory.

Where SQL can express the result, a plan has a matching ``<PLAN>_SQL`` constant with a DuckDB reference query.
These favor clarity and use the self-joins and date spines that the plans avoid. The tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def get_all_plans() -> dict[str, Plan]:
    """Return all plans in this package, keyed by name."""
    plans = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_local_and_public = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_local_and_public and list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]:
                plans[name] = function
    return plans
