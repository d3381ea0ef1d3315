"""Synthetic test text and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Callable, Iterable
from itertools import combinations

import pyarrow.parquet as pq

from landfall.concurrency import run_concurrently

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Edge cases for tokenization and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "a",
    " leading and trailing  ",
    "It's 'quoted', isn't it? We'll see: 3.14e10 'LL'd",
    "two  spaces   three\n\n blank\r\n\ttab \n",
    "no-break   space   em 　wide \u0085 next \x1c file  ",
    "naïve Straße ΣΊΣΥΦΟΣ İstanbul 你好，世界 こんにちは مرحبا 😀👩‍👩‍👧",
    "nul\x00inside \x00 \x7f � \U0010ffff",
    "<|endoftext|> <> < <> <",
    "x" * 20_000,
    "ab" * 3_000 + " " * 500 + "=" * 777 + "1234567890" * 50,
]


def words(seed, count: int) -> list[str]:
    """Generate random words that are deterministic per seed and rarely collide across seeds."""
    rng = random.Random(seed)
    alphabet = "abcdefghijklmnopqrstuvwxyzé"
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(count)]


def generate_text(seed, count: int) -> str:
    """Return the output of :func:`words` as a space-separated string."""
    return " ".join(words(seed, count))


def replace_random_words(text: str, seed, count: int) -> str:
    """Replace ``count`` randomly chosen words in ``text``."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index, word in zip(
        rng.sample(range(len(tokens)), count), words(f"edit {seed}", count)
    ):
        tokens[index] = word
    return " ".join(tokens)


def split_normalized_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def shingles(text: str | None, length: int = 5) -> set[tuple]:
    """Return the set of word shingles in ``text``."""
    tokens = split_normalized_words(text)
    num_shingles = max(len(tokens) - length + 1, bool(tokens))
    return {tuple(tokens[start : start + length]) for start in range(num_shingles)}


def brute_force_components(nodes: Iterable, has_edge: Callable) -> dict:
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for a, b in combinations(components, 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_concurrently(spark, **df_builders: Callable) -> dict:
    """Build and collect several DataFrames concurrently, returning their rows by name.

    Collecting them one at a time would leave most cores idle.
    """
    actions = (
        lambda build_df=build_df: build_df().collect()
        for build_df in df_builders.values()
    )
    return dict(zip(df_builders, run_concurrently(spark, *actions)))
