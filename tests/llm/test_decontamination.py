import random
import re

import pytest

from footfall.llm.decontamination import (
    WORD_PATTERN,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    assert_keeps_columns,
    create_documents_df,
    edge_case_documents,
    sort_rows,
    prose,
)
from tests.support import get_executed_plan, create_df, collect_sorted_rows

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def split_words(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def brute_force_contamination(rows, items, size=13):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    lengths, result = set(map(len, ngram_index)), []
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(item_ids - {None})
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_ids),
                contaminated,
            )
        )
    return sort_rows(result)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 8000])
def test_contamination_matches_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(0)

    def generate_text(min_words, max_words):
        words = rng.choices(
            ["a", "A", "b", "É", "é", "7"], k=rng.randint(min_words, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    edge_case_items = [
        (50, None),
        (51, "?!"),
        (52, "ONE"),
        (None, "7 7"),
        (53, prose(5)),
        (53, prose(5)),
    ]
    items = [(item_id, generate_text(3, 9)) for item_id in range(12)] + edge_case_items
    rows = (
        [(100 + n, generate_text(0, 60)) for n in range(150)]
        + edge_case_documents()
        + [(4, "other")]
    )
    result = find_contamination(
        create_documents_df(spark, rows),
        create_df(spark, items, ITEM_SCHEMA),
        window=5,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert collect_sorted_rows(result.drop("spans")) == brute_force_contamination(
        rows, items, size=5
    )


def test_contamination_requires_five_percent_overlap_and_full_ngram_match(spark):
    passage = [f"w{index}" for index in range(13)]
    rows = [
        (1, " ".join(["x"] * 247 + passage)),
        (2, " ".join(["x"] * 248 + passage)),
        (3, " ".join(passage[:12])),
        (None, " ".join(passage + ["x"] + passage * 2)),
        (None, None),
    ]
    docs = create_documents_df(spark, rows)
    benchmark = create_df(spark, [(7, " ".join(passage))], ITEM_SCHEMA)
    result = find_contamination(docs, benchmark)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(result)
    )
    spans = {row.n_words: list(map(tuple, row.spans)) for row in result.collect()}
    assert spans == {
        260: [(247, 260)],
        261: [(248, 261)],
        12: [],
        40: [(0, 13), (14, 40)],
        0: [],
    }
    clean_df = drop_contaminated(docs, benchmark)
    assert_keeps_columns(clean_df, docs)
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == [
        rows[1],
        rows[2],
        rows[4],
    ]


def test_empty_tables(spark):
    result = find_contamination(
        create_documents_df(spark, [(1, "a b")]), create_df(spark, [], ITEM_SCHEMA)
    )
    assert collect_sorted_rows(result) == [(1, 2, 0, [], [], False)]
    assert (
        find_contamination(
            create_documents_df(spark, []), create_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).count()
        == 0
    )
