"""Small document tables and test helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "fingerprint",
    "row",
    "place",
    "repeated",
    "deleted",
    "verdict",
    "count",
    "numbers",
    "score",
    "a.b",
)

# Fragments whose token boundaries depend on the surrounding text.
_FRAGMENTS = (*"  \n\t\xa0\u2003a'lé語😀7.,<", "  ", "the", "'s")
EDGE_CASE_TEXT = st.lists(
    st.sampled_from((*_FRAGMENTS, "<|endoftext|>", "▁", "\0")) | st.text(max_size=2)
).map("".join)


def generate_text(seed: int, n_words: int) -> str:
    """Generate a single line of synthetic words."""
    rng = random.Random(seed)
    syllables = ("th", "er", "on", "an", "ble", "ing", "ed", "st", "ou", "ré")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "ÉCOLE İ ǅ 語 😀 a\xa0b\x1cc\x85d\0e"),
    (6, generate_text(1, 60)),
    (6, generate_text(1, 60)),
    (6, generate_text(2, 60)),
    (None, generate_text(2, 60)),
    (None, generate_text(3, 60)),
    (None, None),
    (-7, "<|endoftext|> and  <|endoftext|>"),
    (2**62, "\n".join(generate_text(seed, 100) for seed in range(100, 2100))),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with the operators' internal names."""
    extra_cols = [lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(rows, "doc_id long, text string")
        .select("*", *extra_cols)
        .coalesce(partitions)
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def preserves_extra_columns(rows: list) -> bool:
    """Return whether the extra columns added by `make_documents_df` are unchanged."""
    return all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = {node: set() for node in nodes}
    component_ids = {}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids
