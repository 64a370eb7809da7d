"""Quality model tests. Low-quality examples are generated by corrupting synthetic prose."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.crf import LineChains, LineCrf, document_loss, forward_backward
from footfall.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    label_lines,
    score_quality,
)
from tests.llm.corpus import (
    assert_keeps_columns,
    create_documents_df,
    edge_case_documents,
    prose,
)
from tests.support import create_df, collect_sorted_rows

LABEL_SCHEMA = "doc_id BIGINT, quality INT"
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split(" ")[:12] for _ in range(5)),
]


def make_labeled_example(seed):
    is_corrupted = seed % 4 == 0
    return (
        TEXT_CORRUPTIONS[seed % 3](prose(seed)) if is_corrupted else prose(seed)
    ), int(not is_corrupted)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(100 + n, make_labeled_example(n)[0]) for n in range(200)]
    labels = [(100 + n, make_labeled_example(n)[1]) for n in range(200)]
    edge_case_labels = [(None, 1), (1, 1), (2, 0), (4, None), (5, 1), (5, 1), (999, 0)]
    docs_df = create_documents_df(spark, rows + edge_case_documents())
    return fit_quality_model(
        docs_df, create_df(spark, labels + edge_case_labels, LABEL_SCHEMA)
    )


def random_chains():
    rng = np.random.default_rng(1)
    chains = LineChains(
        rng.normal(size=(9, 2)), rng.integers(1, 50, 9), np.array([0, 1, 1, 6, 9])
    )
    return chains, rng.normal(size=7)


def crf_from_params(params):
    return LineCrf(params[:-1].reshape(2, 3), params[-1])


def test_marginals_match_brute_force_enumeration():
    chains, params = random_chains()
    log_odds = crf_from_params(params).log_odds(chains)
    marginals, _ = forward_backward(chains, log_odds, coupling=1.3)
    for start, end in [(0, 1), (1, 6), (6, 9)]:
        labelings = np.array(list(product([0, 1], repeat=end - start)))
        odds = np.exp(
            labelings @ log_odds[start:end] + 1.3 * (np.diff(labelings) == 0).sum(1)
        )
        assert marginals[start:end] == pytest.approx(odds @ labelings / odds.sum())


def test_gradient_matches_finite_differences():
    chains, params = random_chains()

    def loss(theta):
        return document_loss(
            crf_from_params(theta), chains, np.array([True, False, False, True])
        )

    numeric_grad = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert loss(params)[1] == pytest.approx(numeric_grad, abs=1e-3)


def test_filter_keeps_only_high_quality_held_out_documents(spark, model):
    held_out_df = create_documents_df(
        spark, [(n, make_labeled_example(n)[0]) for n in range(1000, 1200)]
    )
    filtered_df = filter_by_quality(held_out_df, model)
    assert_keeps_columns(filtered_df, held_out_df)
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (n,) for n in range(1000, 1200) if make_labeled_example(n)[1]
    ]


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    clean_lines = [prose(seed, 25).replace("\n", " ") for seed in range(8)]
    lines = [*clean_lines[:4], "", *map(TEXT_CORRUPTIONS[0], clean_lines[4:])]
    docs_df = create_documents_df(spark, [(1, "\n".join(lines))])
    labeled_lines = label_lines(docs_df, model).orderBy("line").collect()
    assert [row.line for row in labeled_lines] == [0, 1, 2, 3, 5, 6, 7, 8]
    assert [row.good for row in labeled_lines[:2] + labeled_lines[4:]] == [True] * 2 + [
        False
    ] * 4
    mean = np.average(
        [row.p_good for row in labeled_lines],
        weights=[row.length for row in labeled_lines],
    )
    assert score_quality(docs_df, model).first().score == pytest.approx(mean)


def test_edge_case_documents_have_valid_scores(spark, model):
    docs_df = create_documents_df(spark, edge_case_documents())
    scored_df = score_quality(docs_df.withColumn("score", F.lit("old")), model)
    assert_keeps_columns(scored_df, docs_df, "score")
    scores = [row.score for row in scored_df.select("score").collect()]
    assert scores[:3] == [0, 0, 0] and scores[4] == scores[5] > 0.5 and scores[9] > 0.5
    assert len(scores) == len(edge_case_documents()) and all(
        0 <= score <= 1 for score in scores
    )


def test_untrained_model_gives_text_a_neutral_score(spark):
    empty_df = create_documents_df(spark, [])
    untrained_model = fit_quality_model(empty_df, create_df(spark, [], LABEL_SCHEMA))
    assert score_quality(empty_df, untrained_model).count() == 0
    scored_df = score_quality(
        create_documents_df(spark, [(1, prose(1)), (2, None)]), untrained_model
    )
    assert collect_sorted_rows(scored_df.select("doc_id", "score")) == [
        (1, 0.5),
        (2, 0.0),
    ]
