"""Discover named queries and load the DuckDB SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

PACKAGES = ("operators", "plans", "streaming", "audits", "analytics", "models")

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every `queries` module. All take (spark, data_dir)."""
    modules = [import_module(f"cartwheel.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_expected_sql(name: str) -> str | None:
    """Return the statement in a package's `sql/NAME.sql`, or None if there is no such file.

    Each `${other}` placeholder expands to the statement of that name as a subquery.
    """
    for package in PACKAGES:
        file = resources.files(f"cartwheel.{package}") / "sql" / f"{name}.sql"
        if file.is_file():
            text = file.read_text(encoding="utf-8")
            return _INCLUDE_PATTERN.sub(
                lambda match: f"(\n{load_expected_sql(match[1])})", text
            )
    return None
