"""Synthetic text and helpers for testing the corpus operators."""

import random

from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"


def documents(spark, texts):
    """Build a DataFrame from ``(doc_id, text)`` tuples, or from texts with their indices as ids."""
    rows = texts if texts and isinstance(texts[0], tuple) else list(enumerate(texts))
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df, *names):
    """Add dummy columns whose names collide with those the operators create."""
    return df.withColumns({name: lit("clutter") for name in (*names, "a.b")})


def collect_by_doc_id(df, *columns):
    """Map each ``doc_id`` to its column value, or to a tuple if several columns are given."""
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def generate_text(seed, n_words, syllables="ka lo mi nu pe ra si to vu"):
    """Generate a text of ``n_words`` words built from random syllables."""
    rng, syllables = random.Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
