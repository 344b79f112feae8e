"""Catalog of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shiftledger.plans import (
    checks,
    loads,
    pages,
    predictions,
    previews,
    reports,
    streams,
)

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in (loads, checks, reports, pages, previews, predictions, streams)
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def writes_tables(job: Job) -> bool:
    """Return whether a job writes to a ``target`` namespace."""
    return "target" in inspect.signature(job).parameters
