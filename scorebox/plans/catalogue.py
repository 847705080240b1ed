"""Discover jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scorebox.plans import (
    constrained,
    editing,
    live,
    loading,
    matches,
    modelling,
    publishing,
    quality,
    records,
    tracing,
    versioning,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    *(loading, publishing, editing, versioning, constrained, quality),
    *(matches, records, modelling, live, tracing),
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
