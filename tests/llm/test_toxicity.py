"""Toxicity model tests. Toxic examples use made-up insults."""

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import frames, likelihoods, toxicity
from footfall.llm.kneser_ney import WORD_BITS, WORD_MASK, bigram_keys, term_keys
from footfall.llm.likelihoods import LikelihoodScorer
from footfall.llm.toxicity import _count_ngrams, fit_toxicity_model, score_toxicity
from footfall.session import materialize
from tests.llm.corpus import (
    assert_keeps_columns,
    create_documents_df,
    edge_case_documents,
    prose,
)
from tests.support import (
    get_executed_plan,
    create_df,
    recorded_stages,
    collect_sorted_rows,
    settings,
)

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def example(number):
    rng = random.Random(number)
    words = prose(number).split(" ")
    if number % 5 == 0:
        for _ in range(3):
            insult = (
                rng.choice(["grob", "SNARF!", "blick,"]) if number % 10 else "wet sock"
            )
            words.insert(rng.randrange(len(words)), insult)
    else:
        for benign_word in ("wet", "sock"):
            words[rng.randrange(len(words))] += f" {benign_word}"
    return " ".join(words), int(number % 5 == 0)


def fit(spark, examples, **options):
    docs_df = create_documents_df(
        spark, [(100 + n, text) for n, (text, _) in enumerate(examples)]
    )
    labels_df = create_df(
        spark, [(100 + n, label) for n, (_, label) in enumerate(examples)], LABEL_SCHEMA
    )
    return fit_toxicity_model(docs_df, labels_df, **options)


def training_examples():
    duplicates = [example(5)] * 100
    return [
        *map(example, range(600)),
        *duplicates,
        (None, 0),
        ("", 0),
        (prose(0), None),
    ]


def training_bigrams():
    texts = [text or "" for text, label in training_examples() if label is not None]
    return bigram_keys(pa.array(texts))[0]


def find_duplicate_values(values):
    distinct, counts = np.unique(values, return_counts=True)
    return distinct[counts > 1]


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, training_examples())


@pytest.fixture(scope="module")
def terms(model):
    return model.languages.models.terms.toPandas().set_index("key")


def test_detects_held_out_toxic_documents_despite_training_duplicates(spark, model):
    held_out_df = create_documents_df(
        spark, [(n, example(n)[0]) for n in range(1000, 1200)]
    )
    scores = sorted(
        collect_sorted_rows(
            score_toxicity(held_out_df, model).select("score", "doc_id")
        )
    )
    non_toxic, toxic = scores[:160], scores[160:]
    assert sorted(doc_id for _, doc_id in toxic) == list(range(1000, 1200, 5))
    assert (
        non_toxic[-1][0] < 0.7 and np.mean([score >= 0.7 for score, _ in toxic]) >= 0.9
    )


def test_detects_rare_insults_among_frequent_benign_words(spark, model):
    held_out_df = create_documents_df(
        spark, [(n, example(n)[0]) for n in range(1000, 1200)]
    )
    flagged_ids = {
        row.doc_id
        for row in score_toxicity(held_out_df, model).where("score >= 0.7").collect()
    }
    assert set(range(1005, 1200, 10)) <= flagged_ids <= set(range(1000, 1200, 5))


def test_terms_contain_each_repeated_word_and_bigram_once(terms):
    bigrams = training_bigrams()
    continuations = term_keys(find_duplicate_values(bigrams & WORD_MASK))[:, 1]
    assert (
        sorted(terms.index)
        == np.union1d(term_keys(find_duplicate_values(bigrams)), continuations).tolist()
    )


@pytest.mark.parametrize("max_keys", [frames.MAX_BROADCAST_KEYS, 10])
def test_predecessor_counts_of_repeated_bigrams_are_exact(spark, monkeypatch, max_keys):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", max_keys)
    phrases = [(f"w{n} damp boot", 0) for n in range(300)]
    phrases += [(f"w{n} damp boot", 1) for n in range(200, 900)]
    examples = [*phrases, *map(example, range(50)), ("", 0), ("", 1), *phrases]
    occurrences, trigrams = Counter(), set()
    for text, label in examples:
        keys = bigram_keys(pa.array([text]))[0].tolist()
        occurrences.update(keys)
        trigrams.update(
            (prev_key, key, label) for prev_key, key in pairwise([None, *keys])
        )
    contexts = Counter((key, label) for _, key, label in trigrams)

    rows = [(text, bool(label)) for text, label in examples]
    counts_df = _count_ngrams(
        create_df(spark, rows, "text STRING, is_toxic BOOLEAN").repartition(3)
    )
    actual = collect_sorted_rows(
        counts_df.where("NOT is_word")["key", "ordinary_contexts", "toxic_contexts"]
    )
    assert (bigram_keys(pa.array(["damp boot"]))[0][1], 300, 700) in actual
    assert actual == sorted(
        (key, contexts[key, 0], contexts[key, 1])
        for key, n in occurrences.items()
        if n > 1
    )


@pytest.mark.parametrize("sample, busy_share", [(0.0, 0.25), (1.0, 0.25), (0.5, 0.0)])
def test_counts_are_independent_of_hot_key_detection(
    spark, monkeypatch, sample, busy_share
):
    monkeypatch.setattr(toxicity, "_LAYOUT_SAMPLE", sample)
    monkeypatch.setattr(toxicity, "_BUSY_SHARE", busy_share)
    phrases = [(f"w{n % 150} damp boot", n % 7 == 0) for n in range(400)]
    edge_cases = [
        (None, True),
        (None, False),
        ("", False),
        ("?!", True),
        ("boot", False),
    ]
    rows = [
        *phrases,
        *edge_cases,
        *[(example(n)[0], n % 5 == 0) for n in range(20)],
        *edge_cases,
    ]
    trigrams = Counter()
    for text, label in rows:
        keys = bigram_keys(pa.array([text or ""]))[0].tolist()
        trigrams.update(
            (prev_key, key, label) for prev_key, key in pairwise([None, *keys])
        )
    occurrences, predecessors = Counter(), set()
    for (prev_key, key, label), n in trigrams.items():
        occurrences.update({(False, key, label): n, (True, key & WORD_MASK, label): n})
        predecessors.update(
            [(False, key, label, prev_key), (True, key & WORD_MASK, label, key)]
        )
    contexts = Counter(row[:3] for row in predecessors)
    expected = [
        (
            *ngram,
            *[
                counter[(*ngram, label)]
                for counter in (occurrences, contexts)
                for label in (0, 1)
            ],
        )
        for ngram in sorted({row[:2] for row in occurrences})
    ]

    counts_df = _count_ngrams(
        create_df(spark, rows, "text STRING, is_toxic BOOLEAN").repartition(3)
    )
    actual_df = counts_df[
        "is_word", "key", "ordinary", "toxic", "ordinary_contexts", "toxic_contexts"
    ]
    assert collect_sorted_rows(actual_df) == [
        row for row in expected if row[0] or row[2] + row[3] > 1
    ]


def test_counting_shuffles_each_bigram_once(spark):
    rng = random.Random(0)
    rows = [
        (" ".join(f"w{rng.randrange(80)}" for _ in range(99)), n < 50)
        for n in range(200)
    ]
    examples_df = materialize(
        create_df(spark, rows, "text STRING, is_toxic BOOLEAN").repartition(4)
    )
    with recorded_stages(spark) as stages:
        _count_ngrams(examples_df)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.1 * 200 * 100


@pytest.mark.parametrize("phrase", ["boot", "damp boot"])
def test_hot_word_or_bigram_is_spread_across_partitions(spark, phrase):
    text_col = F.concat(F.col("id").cast("string"), F.lit(f" {phrase}"))
    texts_df = spark.range(20_000).select(
        text_col.alias("text"), F.lit(False).alias("is_toxic")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        layout = toxicity._choose_partition_layout(texts_df, n_bytes=300_000, passes=1)
    batches = toxicity._count_batch_predecessors(
        toxicity._VocabularyShard(0, 1), layout, texts_df.toArrow().to_batches()
    )
    counts_pdf = pa.Table.from_batches(batches).to_pandas()
    assert counts_pdf.groupby(["word", "part"]).size().max() < len(counts_pdf) / 64


def test_phrase_with_many_predecessors_keeps_per_class_counts(spark):
    toxic = [(f"w{n} wet sock", 1) for n in range(2000)]
    non_toxic = [(f"w{n} wet sock", 0) for n in range(200)]
    partial_matches = [
        (f"w{n} {words}", 0) for n in range(4000) for words in ("wet hat", "dry sock")
    ]
    models = fit(spark, [*toxic, *non_toxic, *partial_matches]).languages.models
    keys = term_keys(bigram_keys(pa.array(["wet sock"]))[0])[1]
    log_terms = models.terms.toPandas().set_index("key").loc[keys].to_numpy()
    p_sock_given_wet = np.exp(log_terms.sum(axis=0) + list(models.unknown.values()))
    assert p_sock_given_wet == pytest.approx([200 / 4200, 1], abs=0.005)


def test_next_word_probabilities_sum_to_one(model, terms):
    unknown_log_probs = list(model.languages.models.unknown.values())
    vocab_with_unknown = np.append(
        find_duplicate_values(training_bigrams() & WORD_MASK), WORD_MASK
    )
    for prev_word in [*vocab_with_unknown[::50], WORD_MASK]:
        keys = term_keys(prev_word << WORD_BITS | vocab_with_unknown)
        log_terms = (
            terms.reindex(keys.ravel(), fill_value=0).to_numpy().reshape(*keys.shape, 2)
        )
        assert np.exp(log_terms.sum(axis=1) + unknown_log_probs).sum(
            axis=0
        ) == pytest.approx([1, 1], abs=1e-4)


def test_oversized_model_falls_back_to_join_with_same_scores(spark, model):
    oversized_model = fit(spark, training_examples(), max_worker_bytes=1000)
    duplicates = [(n, example(1000 + n % 10)[0]) for n in range(100, 140)]
    docs_df = create_documents_df(spark, [*edge_case_documents(), *duplicates])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = score_toxicity(docs_df, oversized_model)
        in_memory_df = score_toxicity(docs_df, model)
        assert "Join" in get_executed_plan(
            joined_df
        ) and "Exchange" not in get_executed_plan(in_memory_df)
    assert_keeps_columns(joined_df, docs_df, "log_ratio", "score")
    expected = collect_sorted_rows(
        in_memory_df.select("doc_id", "text", "log_ratio", "score")
    )
    assert collect_sorted_rows(
        joined_df.select("doc_id", "text", "log_ratio", "score")
    ) == [
        (doc_id, text, pytest.approx(ratio, abs=1e-6), pytest.approx(score, abs=1e-4))
        for doc_id, text, ratio, score in expected
    ]


def test_slightly_oversized_model_shuffles_only_rare_terms(
    spark, monkeypatch, model, terms
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(likelihoods, "_JOINED_TERMS_PER_PASS", 10)
    texts = [example(n)[0] for n in range(1000, 3000)]
    docs_df = create_documents_df(spark, list(enumerate(texts)))

    def collect_likelihoods(scorer):
        return collect_sorted_rows(
            scorer.add_likelihoods(docs_df, "text", "both").select("doc_id", "both.*")
        )

    split_scorer = LikelihoodScorer.of(
        model.languages.models, max_worker_bytes=16 * (len(terms) - 1)
    )
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), recorded_stages(spark) as stages:
        actual = collect_likelihoods(split_scorer)
    assert np.allclose(actual, collect_likelihoods(model.languages), rtol=0, atol=1e-12)
    n_bigrams = len(bigram_keys(pa.array(texts))[0])
    assert max(stage.shuffleWriteRecords() for stage in stages) < n_bigrams / 10


def test_multi_pass_counting_gives_same_counts_with_smaller_shuffles(
    spark, monkeypatch
):
    rows = [(text, bool(label)) for text, label in map(example, range(100))]
    examples_df = create_df(spark, rows, "text STRING, is_toxic BOOLEAN")
    examples_df = examples_df.union(
        create_df(spark, [(None, True)], "text STRING, is_toxic BOOLEAN")
    )

    def get_counts_and_max_shuffle():
        with recorded_stages(spark) as stages:
            counts = collect_sorted_rows(_count_ngrams(examples_df))
        return counts, max(stage.shuffleWriteRecords() for stage in stages)

    single_pass_counts, single_pass_shuffle = get_counts_and_max_shuffle()
    monkeypatch.setattr(toxicity, "_TEXT_BYTES_PER_PASS", 1000)
    multi_pass_counts, multi_pass_shuffle = get_counts_and_max_shuffle()
    assert (
        multi_pass_counts == single_pass_counts
        and multi_pass_shuffle < single_pass_shuffle / 2
    )


def test_fit_deletes_materialized_training_text(spark, monkeypatch):
    file_uris = []

    def materialize_and_track(df, **options):
        materialized_df = materialize(df, **options)
        if "text" in materialized_df.columns:
            file_uris.extend(materialized_df.inputFiles())
        return materialized_df

    monkeypatch.setattr(toxicity, "materialize", materialize_and_track)
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_KEYS", 1)
    fit(spark, [example(n) for n in range(10)])
    assert file_uris and not any(Path(urlparse(uri).path).exists() for uri in file_uris)


def test_identical_classes_share_one_kneser_ney_model(spark):
    texts = ["a b c a b", "b c a", "c c b"]
    scorer = fit(spark, [(text, label) for text in texts for label in (0, 1)]).languages

    def get_bigrams(text):
        return list(zip(["", *text.split()], [*text.split(), ""], strict=True))

    counts = Counter(pair for text in texts * 2 for pair in get_bigrams(text))
    contexts = Counter({"unknown": 1}) + Counter(word for _, word in [*counts] * 2)

    def probability(prev_word, word):
        next_counts = {
            second: count
            for (first, second), count in counts.items()
            if first == prev_word
        }
        discounted_count = max(next_counts.get(word, 0) - 0.75, 0)
        backoff = (0.75 * len(next_counts) + 1) * contexts[word] / contexts.total()
        return (discounted_count + backoff) / (sum(next_counts.values()) + 1)

    expected = np.mean(
        [np.log(probability(*pair)) for pair in get_bigrams("a c b unknown a b")]
    )
    docs_df = create_documents_df(spark, [(1, "A c, b unknown a b.")])
    actual = scorer.add_likelihoods(docs_df, "text", "both").first().both
    assert list(actual) == pytest.approx([expected, expected], rel=1e-5)


def test_edge_case_documents_are_not_toxic(spark, model):
    docs_df = create_documents_df(spark, edge_case_documents())
    scored_df = score_toxicity(docs_df, model)
    assert_keeps_columns(scored_df, docs_df, "log_ratio", "score")
    scores = [row.score for row in scored_df.select("score").collect()]
    assert len(scores) == len(edge_case_documents()) and all(
        0 <= score < 0.7 for score in scores
    )
    assert scores[0] == scores[1] == scores[2]


def test_untrained_model_gives_text_a_neutral_score(spark):
    untrained_model = fit(spark, [])
    assert score_toxicity(create_documents_df(spark, []), untrained_model).count() == 0
    assert (
        score_toxicity(create_documents_df(spark, [(1, "grob")]), untrained_model)
        .first()
        .score
        == 0.5
    )
