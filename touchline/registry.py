"""Registry of the jobs exposed by the CLI."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a ``(spark, root, *, options)`` function as a CLI job and return it unchanged."""
    JOBS[function.__name__] = function
    return function
