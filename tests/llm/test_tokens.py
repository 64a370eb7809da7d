import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from footfall.llm import tokens
from footfall.llm.tokens import Vocabulary, count_bpe_tokens, count_tokens
from footfall.llm.words import hash_strings
from tests.llm.corpus import (
    assert_keeps_columns,
    create_documents_df,
    edge_case_documents,
    prose,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000.,'!7aéΣİ\u0301😀漢",
    *["'s", "'LL", "aaa", " the", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


@cache
def library(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@cache
def vocabulary(name):
    return Vocabulary(library(name).to_str())


def reference_token_ids(text, name=TOKENIZER_FILES[0]):
    return library(name).encode(text or "", add_special_tokens=False).ids


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_bpe_tokens(list("abcd"), {("b", "c"): 1, ("a", "b"): 2, ("c", "d"): 3})
        == 3
    )
    assert (
        count_bpe_tokens(list("aaab"), {("a", "a"): 1, ("a", "b"): 2, ("aa", "ab"): 3})
        == 1
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=5,
    )
)
def test_counts_and_ids_match_reference_tokenizer(name, texts):
    expected = [reference_token_ids(text, name) for text in texts]
    batch = pa.array(["left out", *texts])[1:]
    assert vocabulary(name).count(batch).tolist() == list(map(len, expected))
    ids, offsets = vocabulary(name).encode(batch)
    assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == expected


def test_counts_are_correct_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 500)
    for text in map(prose, [1, 2, 1, 3]):
        assert vocabulary(TOKENIZER_FILES[0]).count(pa.array([text])).tolist() == [
            len(reference_token_ids(text))
        ]


def test_encode_handles_chunk_hash_collisions(monkeypatch):
    monkeypatch.setattr(tokens, "hash_strings", lambda chunks: hash_strings(chunks) % 7)
    for text in map(prose, [4, 5, 4, 6]):
        assert vocabulary(TOKENIZER_FILES[0]).encode(pa.array([text]))[
            0
        ].tolist() == reference_token_ids(text)


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level BPE"):
        Vocabulary(Tokenizer(models.WordLevel({"a": 0}, unk_token="a")).to_str())


def test_counts_all_tokens_in_edge_case_documents(spark):
    docs_df = create_documents_df(spark, edge_case_documents())
    counts_df = count_tokens(docs_df, TOKENIZER_FILES[0])
    assert_keeps_columns(counts_df, docs_df, "n_tokens")
    expected = [len(reference_token_ids(text)) for _, text in edge_case_documents()]
    assert [row.n_tokens for row in counts_df.select("n_tokens").collect()] == expected
    assert (
        count_tokens(create_documents_df(spark, []), TOKENIZER_FILES[0]).collect() == []
    )
