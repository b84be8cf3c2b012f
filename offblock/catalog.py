"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from offblock import models, plans, streaming


def _is_job(name: str, function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    positional_names = [
        parameter.name
        for parameter in parameters
        if parameter.kind is not parameter.KEYWORD_ONLY
    ]
    return positional_names == ["spark", "data_dir"] and not name.startswith(
        ("_", "read_")
    )


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions with positional parameters ``(spark, data_dir)`` by name, excluding ``read_*``."""
    jobs_by_name = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name.endswith("_sql"):
                continue
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs_by_name |= {
                name: function
                for name, function in functions
                if _is_job(name, function)
            }
    return dict(sorted(jobs_by_name.items()))
