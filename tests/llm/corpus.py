"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql.functions import lit

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "words start end row page site_key page_key line_keys spans key count size block rank "
    "shingles kinds score keep component_id _slice _slices _hot_key"
).split()


def random_words(seed, length, vocabulary=5000):
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def random_sentence(seed, length, vocabulary=5000):
    return " ".join(random_words(seed, length, vocabulary))


def documents(spark, rows):
    """Create a DataFrame from texts (assigned IDs from 0) or `(doc_id, text, ...)` tuples."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows_with_ids], DOCUMENT_COLUMNS
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_by_id(df, *columns):
    """Collect one or more columns into a dict keyed by `doc_id`, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result


def collect_ids(df):
    """Return all `doc_id` values in sorted order, with nulls mapped to -1."""
    return sorted(-1 if row.doc_id is None else row.doc_id for row in df.collect())


def has_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(node in plan for node in ("Python", "Pandas", "Arrow"))
