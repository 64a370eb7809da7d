"""Test that operators return the same results when their key tables are too large to broadcast."""

import pytest

from footfall.llm import frames
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.warc.archive import read_pages, write_pages
from tests.llm.corpus import assert_keeps_columns, create_documents_df, sort_rows, prose
from tests.support import create_df, collect_sorted_rows, settings

CLEAN_DOCUMENTS = [
    *[(doc_id, prose(doc_id)) for doc_id in range(20)],
    (20, None),
    (None, prose(21)),
]


@pytest.fixture(autouse=True)
def no_keys_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_exact_and_near_duplicates_are_dropped(spark):
    docs = create_documents_df(
        spark,
        [
            *CLEAN_DOCUMENTS,
            CLEAN_DOCUMENTS[0],
            (30, prose(1)),
            (31, f"{prose(2)} more"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert_keeps_columns(deduplicated_df, docs)
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        CLEAN_DOCUMENTS
    )


def test_contaminated_documents_are_dropped(spark):
    benchmark = create_df(spark, [(1, prose(99))], "item_id BIGINT, text STRING")
    docs = create_documents_df(
        spark, [*CLEAN_DOCUMENTS, (0, prose(99)), (None, prose(99))]
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert_keeps_columns(clean_df, docs)
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == sort_rows(
        CLEAN_DOCUMENTS
    )


def test_duplicate_payloads_are_written_as_revisit_records(spark, tmp_path):
    pages = [(1, "a", prose(1)), (2, "b", prose(2)), (3, "c", prose(1)), (4, "d", None)]
    write_pages(
        create_df(spark, pages, "page_id BIGINT, url STRING, html STRING"),
        str(tmp_path),
    )
    result = read_pages(spark, str(tmp_path)).select("page_id", "refers_to")
    assert collect_sorted_rows(result) == [
        ("1", None),
        ("2", None),
        ("3", "1"),
        ("4", None),
    ]
