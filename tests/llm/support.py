"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "spans",
    "key",
    "size",
    "words",
    "ids",
    "listed",
    "hash",
    "result",
    "term",
)


def documents(spark, rows):
    """Create a DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    extra_fields = ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
    return create_df(
        spark,
        f"doc_id long, text string, {extra_fields}",
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
    )


def generate_random_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(count)]


def find_python_nodes(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        node for node in ("Python", "InPandas", "InArrow", "ArrowEval") if node in plan
    ]
