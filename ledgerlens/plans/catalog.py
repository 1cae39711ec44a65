"""Catalog of named jobs and their SQL statements."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

AREAS = (
    "ingest",
    "loading",
    "quality",
    "analytics",
    "monitoring",
    "browsing",
    "capacity",
    "streams",
    "learning",
)

Job = Callable[..., DataFrame]


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return the public functions of an area's ``jobs`` module, in definition order."""
    module = import_module(f"{__package__}.{area}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_jobs() -> dict[str, Job]:
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "`")


@cache
def _load_sql_files() -> dict[str, str]:
    files = (
        file
        for area in AREAS
        for file in resources.files(f"{__package__}.{area}").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }


def sql_statement(name: str) -> str:
    """Return a job's equivalent DuckDB query, replacing each ``{{other}}`` with the query in ``other.sql``."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{sql_statement(match[1])})",
        _load_sql_files()[name],
    )


def sql_statements() -> dict[str, str]:
    """Return the SQL statement of every job that has one, keyed by job name."""
    return {
        name: sql_statement(name) for name in all_jobs() if name in _load_sql_files()
    }
