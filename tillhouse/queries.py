"""Discover the library's queries and their reference SQL definitions by name."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

_PACKAGES = (
    "tillhouse.plans",
    "tillhouse.streaming",
    "tillhouse.jobs",
    "tillhouse.analytics",
    "tillhouse.models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that take ``spark`` and ``data_dir`` first and return a DataFrame."""
    queries = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_module_function = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if (
                    is_module_function
                    and not name.startswith("_")
                    and _is_query(inspect.signature(member))
                ):
                    queries[name] = member
    return queries


def _is_query(signature: inspect.Signature) -> bool:
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _read_sql_files() -> dict[str, str]:
    sql_dirs = [resources.files(package) / "sql" for package in _PACKAGES]
    files = [
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def load_sql_definitions() -> dict[str, str]:
    """Return self-contained DuckDB statements over the staged tables, which tests use to verify query results.

    A file declares its dependencies in a ``-- uses:`` line; they are inlined as common table expressions.
    """
    sql_by_name = _read_sql_files()

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in re.findall(r"^-- uses: (.+)$", sql_by_name[name], re.M)
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                item
                for dep in direct_deps
                for item in (*resolve_dependencies(dep), dep)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in (*resolve_dependencies(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
