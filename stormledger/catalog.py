"""Query catalog: discovers public functions whose required parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from stormledger import plans, streaming

Query = Callable[..., DataFrame]


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def queries() -> dict[str, Query]:
    """Return all batch and streaming queries by name, in module order."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), _is_query
            )
            registry |= {
                name: query
                for name, query in members
                if query.__module__ == module.name
            }
    return registry


def has_parameter(query: Query, parameter: str) -> bool:
    """Return whether the query accepts ``parameter``.

    Queries that accept ``output_dir`` write their own tables.
    """
    return parameter in inspect.signature(query).parameters
