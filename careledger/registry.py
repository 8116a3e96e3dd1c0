"""Discover the built-in queries and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "models",
    "operators",
    "quality",
    "reports",
    "billing",
    "care",
    "changes",
    "streaming",
    "learning",
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the `queries` modules that require only `spark` and `folder`, keyed by name."""
    queries_by_name = {}
    for package in PACKAGES:
        module = import_module(f"careledger.{package}.queries")
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                parameters = inspect.signature(function).parameters.values()
                if [p.name for p in parameters if p.default is p.empty] == [
                    "spark",
                    "folder",
                ]:
                    queries_by_name[name] = function
    return queries_by_name


def get_reference_sql() -> dict[str, str]:
    """Return each query's simplest equivalent in DuckDB SQL over the source tables, keyed by query name.

    DuckDB has no SHA-512, so statements that need it call `pseudonym(text, charset)`, which the caller must define.
    """
    sql_folders = [
        resources.files(f"careledger.{package}") / "sql" for package in PACKAGES
    ]
    sql_files = [
        file for folder in sql_folders if folder.is_dir() for file in folder.iterdir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sorted(sql_files, key=str)
    }
