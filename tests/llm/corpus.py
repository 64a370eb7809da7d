"""Small test corpora. All text is synthetic."""

import random

from tests.support import create_df

_SYLLABLES = "ka lo mi ter an su ve dor pi nal ré ün".split()
_STOP_WORDS = "the of and a to in".split()

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id words digest shingle size count bucket _bucket _rank _run _key0 hub value good `a.b`"
).split()


def prose(seed, words=60):
    """Generate sentences of pseudo-words, a few per line."""
    rng, text = random.Random(seed), ""
    while words > 0:
        length = min(words, rng.randint(4, 12))
        sentence = " ".join(
            (
                rng.choice(_STOP_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
            )
            for _ in range(length)
        )
        text += sentence.capitalize() + rng.choice([". ", ". ", ".\n"])
        words -= length
    return text.strip()


def edge_case_documents():
    """Return rows with nulls, empty and blank texts, a very long text and word, and duplicates."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\r "),
        (4, "one"),
        (5, prose(5)),
        (5, prose(5)),
        (None, prose(6)),
        (None, None),
        (-(2**63), "\x00 naïve 😀 İ\u212a \ufeff 漢字"),
        (2**63 - 1, prose(7, words=30_000)),
        (8, "x" * 100_000),
    ]


def create_documents_df(spark, rows):
    """Create a DataFrame of ``doc_id``, ``text`` and extra columns whose names may collide."""
    extra_fields = "".join(f", {name} STRING" for name in CONFLICTING_COLUMNS)
    padded_rows = [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]
    return create_df(spark, padded_rows, f"doc_id BIGINT, text STRING{extra_fields}")


def sort_rows(rows):
    """Sort tuples in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_keeps_columns(result, docs, *added_columns):
    assert result.columns == [*docs.columns, *added_columns]
