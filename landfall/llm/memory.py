"""Limit the executor memory overhead (non-heap memory) of tasks that run Python code."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

from landfall.llm.arrays import SLICE_BYTES
from landfall.sources.workspace import passing_setting

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap Arrow batches at ``SLICE_BYTES`` for jobs that run inside the ``with`` block.

    A typical batch of documents is tens of megabytes, held off-heap by both the JVM and Python.
    A batch size already configured on the session is not overridden.
    """
    return passing_setting(spark, ARROW_BATCH_BYTES_CONF, str(SLICE_BYTES))


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Decorate a batch iterator function to release unused memory after the last batch.

    Spark reuses Python workers across tasks, and their allocators retain freed memory. Without
    this, every worker would stay at its peak memory usage, even when idle.
    """

    @wraps(task)
    def wrapper(batches):
        yield from task(batches)
        release_memory()

    return wrapper


def release_memory() -> None:
    """Return memory freed in this process by Arrow (and, with glibc, by NumPy) to the OS."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))
