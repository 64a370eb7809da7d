import random
from itertools import combinations

import numpy as np
import pytest

from footfall.llm import near_duplicates
from footfall.llm.components import connected_components
from footfall.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from footfall.llm.signatures import MinHash
from tests.llm.corpus import (
    assert_keeps_columns,
    create_documents_df,
    edge_case_documents,
    sort_rows,
    prose,
)
from tests.support import create_df, collect_sorted_rows


def find_component_roots(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def brute_force_near_duplicates(rows, shingle_size, threshold_pct):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    roots = find_component_roots(
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(
            [s for s in shingle_sets if s[0] is not None and s[1]], 2
        )
        if (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    )
    return sort_rows(
        (doc_id, len(shingles), roots.get(doc_id, doc_id), doc_id not in roots)
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def test_clusters_match_brute_force(spark):
    rng, base_text = random.Random(0), prose(1, 120)
    variants = [
        apply_random_edits(base_text, rng, rng.randint(0, 6)) for _ in range(80)
    ]
    edited_variants = [apply_random_edits(text, rng, 2) for text in variants[:40]]
    edit_chain = [prose(2, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 3))
    shared_prefix_texts = [
        f"{prose(3, 80)} {prose(100 + n, 4 + n % 20)}" for n in range(60)
    ]
    boundary_cases = [" ".join(map(str, range(count))) for count in (19, 22)] + [
        "a b",
        "A\tB",
        "É",
        "é",
    ]
    texts = (
        variants
        + edited_variants
        + edit_chain
        + shared_prefix_texts
        + boundary_cases
        + [base_text.upper()] * 100
    )
    rng.shuffle(texts)
    rows = list(enumerate(texts, 100)) + edge_case_documents() + [(4, edit_chain[-1])]
    result = find_near_duplicates(
        create_documents_df(spark, rows), MinHash(3, 85), block_shingles=5000
    )
    assert collect_sorted_rows(result) == brute_force_near_duplicates(rows, 3, 85)


def test_texts_sharing_a_doc_id_are_not_grouped_into_one_tile(spark, monkeypatch):
    connect_tiles = near_duplicates._connect_tiles
    tile_sizes = []

    def connect_tiles_spy(members, tile_keys, minhash):
        tile_sizes.extend(
            row["count"] for row in members.groupBy(*tile_keys).count().collect()
        )
        return connect_tiles(members, tile_keys, minhash)

    monkeypatch.setattr(near_duplicates, "_connect_tiles", connect_tiles_spy)
    rows = [(50, prose(n, 100)) for n in range(200)]
    rows += [
        (10, prose(3, 100) + " More."),
        (90, prose(4, 100) + " More."),
        (70, prose(999)),
    ]
    result = find_near_duplicates(create_documents_df(spark, rows))
    assert collect_sorted_rows(result) == brute_force_near_duplicates(rows, 5, 80)
    assert tile_sizes == [2, 2]


def test_keeps_one_document_per_cluster(spark):
    original = prose(9, 200)
    duplicates = [(30, original), (20, original + " More."), (40, original), (4, "two")]
    docs = create_documents_df(spark, edge_case_documents() + duplicates)
    deduplicated_df = drop_near_duplicates(docs)
    assert_keeps_columns(deduplicated_df, docs)
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        {*edge_case_documents(), duplicates[1]}
    )


def test_empty_table_has_no_clusters(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_signatures_estimate_jaccard_similarity():
    minhash = MinHash()
    rng = np.random.default_rng(0)
    estimates = []
    for shingle_hashes in rng.integers(-(2**63), 2**63, (200, 1000)):
        left, right = minhash.signatures([shingle_hashes[:900], shingle_hashes[100:]])
        estimates.append(np.mean(left == right))
        assert np.intersect1d(*minhash.band_keys(np.array([left, right]))).size
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) == pytest.approx(0.025, abs=0.005)
    band_rows = minhash.band_rows
    assert minhash.miss_chance(band_rows) <= 1e-5 < minhash.miss_chance(band_rows + 1)


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(900, n) for n in range(500, 700)] * 2,
        (7, 7),
    ]
    result = connected_components(
        create_df(spark, [*edges, (None, 1000)], "a BIGINT, b BIGINT")
    )
    assert dict(collect_sorted_rows(result)) == find_component_roots(edges)
