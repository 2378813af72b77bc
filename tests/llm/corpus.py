"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from demandlab.runtime import create_small_dataframe

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row id_key text_key digest node group size found lines keys host.name _salt".split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa qué ri so tü va we xi yo zu".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Build edge cases: null, empty, blank and very long texts; null and reused ids; duplicates."""
    texts = [None, None, "", " \t\n", "x", "\0é😀", generate_text(-1, 60_000)]
    rows = list(enumerate(texts, first_id))
    rows += [
        (None, generate_text(-2, 90)),
        (None, generate_text(-2, 90)),
        (None, generate_text(-3, 90)),
        (None, None),
    ]
    rows += [(first_id + 20, generate_text(-4, 90))] * 3 + [
        (first_id + 20, generate_text(-5, 90))
    ]
    return [*rows, (-first_id, generate_text(-3, 90))]


def make_documents(spark, rows) -> DataFrame:
    """Create a multi-partition documents DataFrame that includes ``CONFLICTING_COLUMNS``."""
    docs_df = create_small_dataframe(
        spark, rows, "doc_id long, text string"
    ).repartition(3)
    return docs_df.select(
        "*", *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)


def with_conflicting_columns(rows) -> list[tuple]:
    """Return the expected output of a filter that keeps ``rows`` from :func:`make_documents`."""
    return sort_rows(
        (*row, *(f"my {name}" for name in CONFLICTING_COLUMNS)) for row in rows
    )


def min_doc_id(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
