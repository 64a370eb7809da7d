"""Tests for array operations on batches with no words, and for slicing large batches."""

import pyarrow as pa
import pytest

from footfall.llm import workers
from footfall.llm.kneser_ney import bigram_keys
from footfall.llm.quality import extract_line_chains
from footfall.llm.signatures import MinHash
from tests.llm.test_tokens import TOKENIZER_FILES, vocabulary


def arrow_round_trip(texts):
    batch = pa.record_batch({"text": texts})
    return pa.ipc.read_record_batch(batch.serialize(), batch.schema)["text"]


@pytest.mark.parametrize("texts", [["", ""], [" \n", ""]])
def test_handles_batch_without_words(texts):
    batch = arrow_round_trip(texts)
    chains, _ = extract_line_chains(batch)
    assert chains.offsets.tolist() == [0, 0, 0] and chains.sweeps == ([], [])
    assert bigram_keys(batch)[0].tolist() == [0, 0]
    assert list(map(len, MinHash().shingle_sets(batch))) == [0, 0]
    assert vocabulary(TOKENIZER_FILES[0]).count(batch).tolist() == [0, 0]
    assert vocabulary(TOKENIZER_FILES[0]).encode(batch)[1].tolist() == [0, 0, 0]


def test_slices_cover_batch_and_exceed_size_limit_by_at_most_one_text(monkeypatch):
    monkeypatch.setattr(workers, "SLICE_BYTES", 10)
    texts = ["x" * size for size in (0, 35, 0, 3, 4, 4, 4, 10, 0)]
    chunks = [
        texts[batch_slice] for batch_slice in workers.iter_slices(pa.array(texts))
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(chunk and len("".join(chunk[1:])) < 10 for chunk in chunks)
