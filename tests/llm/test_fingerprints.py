import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from footfall.llm.fingerprints import (
    BlockTables,
    add_fingerprints,
    count_near_documents,
    find_near_fingerprints,
    simhash,
)
from tests.llm.corpus import (
    assert_keeps_columns,
    create_documents_df,
    edge_case_documents,
    prose,
)
from tests.support import create_df, collect_sorted_rows


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_simhash_bits_match_sign_of_weighted_sums():
    rng = random.Random(0)
    terms = rng.choices([rng.getrandbits(64) for _ in range(30)], k=120)
    weighted_sums = [
        sum(
            n.bit_length() * (1 if term >> bit & 1 else -1)
            for term, n in Counter(terms).items()
        )
        for bit in range(64)
    ]
    expected = sum(2**bit for bit, total in enumerate(weighted_sums) if total > 0)
    assert simhash(np.array(terms, np.uint64)) == to_signed_int64(expected)


def test_fingerprints_depend_only_on_normalized_text(spark):
    text = prose(1, 500)
    variants = [text, text.upper().replace(" ", "  "), text + " one more", text[::-1]]
    docs = create_documents_df(spark, [*edge_case_documents(), *enumerate(variants)])
    result = add_fingerprints(docs)
    assert_keeps_columns(result, docs, "fingerprint")
    *edge_cases, original, reformatted, extended, unrelated = [
        row[0] for row in result[["fingerprint"]].collect()
    ]
    assert (
        edge_cases[:3] == [0, 0, 0]
        and edge_cases[3] != 0
        and edge_cases[4] == edge_cases[5]
    )
    assert original == reformatted
    assert (
        hamming_distance(original, extended) <= 4
        and hamming_distance(original, unrelated) > 20
    )


@pytest.mark.parametrize(
    "tables", [BlockTables(tile_size=16), BlockTables(radius=5, blocks=7)]
)
def test_block_tables_find_exactly_the_pairs_within_hamming_radius(spark, tables):
    rng = random.Random(0)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    values = [
        to_signed_int64(
            centre ^ sum(2**bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
        for centre in rng.choices(centres, [1, 1, 1, 1, 6], k=500)
    ]
    counts = Counter(values)
    rows = [(value,) for value in [*values, None]]
    fingerprints_df = create_df(spark, rows, "fingerprint BIGINT")
    pairs = [
        (*pair, hamming_distance(*pair)) for pair in combinations(sorted(counts), 2)
    ]
    expected_pairs = [pair for pair in pairs if pair[2] <= tables.radius]
    assert (
        collect_sorted_rows(find_near_fingerprints(fingerprints_df, tables))
        == expected_pairs
    )
    assert collect_sorted_rows(count_near_documents(fingerprints_df, tables)) == [
        (
            value,
            count,
            sum(
                0 < hamming_distance(value, other) <= tables.radius for other in values
            ),
        )
        for value, count in sorted(counts.items())
    ]


def test_empty_table_has_no_near_fingerprints(spark):
    assert (
        count_near_documents(add_fingerprints(create_documents_df(spark, []))).count()
        == 0
    )
