"""Tests for text operators' memory usage outside the executor heap, using synthetic text."""

import mmap
from pathlib import Path

import numpy as np
import pytest

from landfall.llm import memory, ngram_join, packing, repeats, substring_dedup, toxicity
from landfall.llm.arrays import SLICE_BYTES, in_slices
from landfall.llm.toxicity_model import ToxicityModel


@pytest.fixture(scope="module")
def docs(spark):
    """Return about 6 MB of unrelated documents in a single partition."""
    text_expr = "array_join(transform(sequence(1, 100), at -> sha2(concat(id, '-', at), 256)), ' ')"
    return spark.range(0, 1000, 1, 1).selectExpr("id AS doc_id", f"{text_expr} AS text")


@pytest.fixture
def releases(spark, monkeypatch):
    release_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(memory, "release_memory", lambda: release_count.add(1))
    return release_count


@pytest.mark.parametrize(
    "module, operator",
    [
        (ngram_join, ngram_join.ngram_components),
        (repeats, substring_dedup.remove_repeated_passages),
        (packing, packing.packing_manifest),
    ],
)
def test_python_workers_receive_size_limited_batches(
    spark, docs, releases, monkeypatch, module, operator
):
    rows_in_small_batches = spark.sparkContext.accumulator(0)

    def spy_in_slices(batches, **kwargs):
        for batch in batches:
            rows_in_small_batches.add(len(batch) * (batch.nbytes < 1.1 * SLICE_BYTES))
            yield from in_slices([batch], **kwargs)

    monkeypatch.setattr(module, "in_slices", spy_in_slices)
    assert operator(docs).select("doc_id").distinct().count() == 1000
    assert rows_in_small_batches.value >= 1000 and releases.value > 0
    assert spark.conf.get(memory.ARROW_BATCH_BYTES_CONF, None) is None


def test_scoring_task_releases_memory(docs, releases):
    assert toxicity.drop_toxic(docs, ToxicityModel(0.1)).count() == 1000
    assert releases.value == 1


def test_preserves_configured_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set(memory.ARROW_BATCH_BYTES_CONF, "5m")
    with memory.limit_arrow_batch_size(session):
        assert session.conf.get(memory.ARROW_BATCH_BYTES_CONF) == "5m"
    assert session.conf.get(memory.ARROW_BATCH_BYTES_CONF) == "5m"


def test_resident_memory_drops_after_task_completes():
    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    @memory.releasing
    def allocate_arrays(batches):
        arrays = [np.ones(2**16, np.uint8) for _ in batches]
        # Keep some arrays alive so the allocator cannot return the memory to the OS on its own.
        yield arrays[::100], get_rss_bytes()

    [(_, rss_during_task)] = allocate_arrays(range(2001))
    assert get_rss_bytes() < rss_during_task - 2**26
