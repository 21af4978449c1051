"""Registry of named queries, which take a session and a data folder and return a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "operators",
    "plans",
    "analytics",
    "estimates",
    "graphs",
    "models",
    "streaming",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = [import_module(f"seatsweep.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
