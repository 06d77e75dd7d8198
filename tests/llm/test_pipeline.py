"""Test that each pipeline stage removes only the documents it is meant to filter out."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from demandcast.session import create_small_df
from tests.llm.corpus import Document, to_documents, make_documents_df, sort_rows, prose

CLEAN_DOCS = [
    Document(n, prose(n, 150), source="books" if n % 5 == 0 else "web")
    for n in range(200)
]

# Synthetic test data: deliberately corrupted, toxic and duplicated texts.
JUNK_DOCS = [
    Document(300, prose(300).replace(" ", "### ")),
    Document(301, None),
    Document(302, "", None, None),
]
TOXIC_DOCS = [
    Document(n, f"{prose(n, 70)} dolt {prose(-n, 70)} nitwit") for n in range(400, 420)
]
DUPLICATE_DOCS = [
    Document(500, CLEAN_DOCS[3].text),
    Document(501, CLEAN_DOCS[4].text + " ka lo"),
    CLEAN_DOCS[6],
]


def _write_folder(spark, data_dir: str, documents: list[Document]) -> str:
    make_documents_df(spark, documents).write.parquet(f"{data_dir}/documents.parquet")
    labels = [
        (doc.doc_id, 1, int(doc in TOXIC_DOCS))
        for doc in (CLEAN_DOCS + TOXIC_DOCS)[::2]
    ]
    create_small_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return data_dir


@pytest.fixture
def inputs(monkeypatch) -> dict:
    """Capture the input DataFrame of each stage, keyed by stage name."""
    stage_inputs = {}

    def wrap_stage(name, stage_fn):
        return name, lambda spark, df, data_dir: stage_fn(
            spark, stage_inputs.setdefault(name, df), data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return stage_inputs


def test_each_stage_produces_expected_output(spark, output, inputs):
    rows = corpus_pipeline.run_pipeline(
        spark,
        _write_folder(
            spark, output, CLEAN_DOCS + JUNK_DOCS + TOXIC_DOCS + DUPLICATE_DOCS
        ),
    ).collect()
    assert all(df.dtypes == inputs["quality"].dtypes for df in inputs.values())
    assert to_documents(inputs["toxicity"]) == sort_rows(
        CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS
    )
    assert to_documents(inputs["near_duplicates"]) == sort_rows(
        CLEAN_DOCS + DUPLICATE_DOCS
    )
    assert to_documents(inputs["mixing"]) == CLEAN_DOCS

    mixed_docs = to_documents(inputs["tokenizing"])
    # Blocks of four repeat as web, books, web; only web remains after the tenth and last block of books.
    assert mixed_docs == CLEAN_DOCS and Counter(doc.source for doc in mixed_docs) == {
        "books": 40,
        "web": 160,
    }
    assert sorted(row.doc_id for row in rows) == [doc.doc_id for doc in mixed_docs]
    ordered_rows = sorted(rows, key=lambda row: row.position)
    assert [row.position for row in ordered_rows] == list(range(len(mixed_docs)))
    assert [row.source for row in ordered_rows] == (
        ["web"] * 4 + ["books"] * 4 + ["web"] * 4
    ) * 10 + ["web"] * 80
    assert all(row.lossless and row.n_tokens == len(row.ids) > 150 for row in rows)


def test_junk_is_filtered_when_null_texts_are_labelled_high_quality(spark, output):
    documents = (
        [doc._replace(text=None) for doc in CLEAN_DOCS[:20]]
        + CLEAN_DOCS[20:]
        + JUNK_DOCS
    )
    filtered_df = corpus_pipeline.filter_quality(
        spark,
        make_documents_df(spark, documents),
        _write_folder(spark, output, documents),
    )
    assert to_documents(filtered_df) == CLEAN_DOCS[20:]


def test_handles_empty_corpus(spark, output):
    assert (
        corpus_pipeline.run_pipeline(spark, _write_folder(spark, output, [])).collect()
        == []
    )
