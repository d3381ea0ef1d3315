"""Discover the library's runnable jobs and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from landfall import plans, streaming
from landfall.streaming.job import StreamJob

Job = Callable[[SparkSession, str], DataFrame]


def _iter_public_members(predicate: Callable[[Any], bool]) -> Iterator[tuple[str, Any]]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), predicate
            )
            yield from (
                (name, member) for name, member in members if not name.startswith("_")
            )


@cache
def all_jobs() -> dict[str, Job]:
    """Return all public ``(spark, data_dir)`` functions, keyed by name minus the ``run_`` prefix."""
    jobs = {
        name.removeprefix("run_"): function
        for name, function in _iter_public_members(inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    return dict(sorted(jobs.items()))


@cache
def stream_jobs() -> dict[str, type[StreamJob]]:
    """Return all public ``StreamJob`` subclasses, keyed by name."""
    classes = _iter_public_members(inspect.isclass)
    return {name: cls for name, cls in classes if StreamJob in cls.__mro__[1:]}
