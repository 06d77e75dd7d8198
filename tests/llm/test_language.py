"""Test language identification against a reference implementation and on held-out documents."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from demandcast.llm import queries
from demandcast.llm.language import fit_language_profiles
from tests.llm.corpus import (
    Document,
    make_documents_df,
    is_held_out,
    make_edge_case_documents,
    prose,
)

SIZE, DOCUMENT_GRAMS = 120, 40


def _rank_ngrams(text: str | None, max_ngrams: int) -> dict[str, int]:
    words = "".join(
        char if char.isalpha() else " " for char in (text or "").lower()
    ).split()
    counts = Counter()
    for word, count in Counter(f" {word} " for word in words).items():
        for ngram in (
            word[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(word) - n + 1)
        ):
            counts[ngram] += count
    del counts[" "]
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda g: (-counts[g], len(g), g))[:max_ngrams]
        )
    }


def _predict_language(
    text: str | None, profiles: dict[str, dict[str, int]]
) -> tuple[str, float]:
    doc_ranks = _rank_ngrams(text, DOCUMENT_GRAMS)
    distance, lang = min(
        (
            sum(
                abs(rank - profile[ngram]) if ngram in profile else SIZE
                for ngram, rank in doc_ranks.items()
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return (lang, 1 - distance / (SIZE * len(doc_ranks))) if doc_ranks else ("und", 0)


def test_predictions_and_scores_match_brute_force(spark):
    train_docs = [
        Document(n, prose(n, lang=lang), lang)
        for n in range(20)
        for lang in ("aa", "bb")
    ]
    train_docs += [
        doc._replace(lang="twin of bb") for doc in train_docs if doc.lang == "bb"
    ] + make_edge_case_documents()
    profiles = {
        lang: _rank_ngrams(
            " ".join(doc.text or "" for doc in train_docs if doc.lang == lang), SIZE
        )
        for lang in ("aa", "bb", "twin of bb")
    }
    mixed_language_doc = Document(1, prose(1, 10_000) + " " + prose(2, 40_000, "bb"))
    documents = [
        *make_edge_case_documents(),
        mixed_language_doc,
        Document(2, prose(50, 5, "bb").upper()),
        Document(3, "中文"),
    ]
    predictions_df = fit_language_profiles(
        make_documents_df(spark, train_docs), SIZE
    ).identify(make_documents_df(spark, documents), DOCUMENT_GRAMS)
    rows = predictions_df.select("doc_id", "text", "lang_pred", "score").collect()
    assert len(rows) == len(documents)
    for row in rows:
        assert row[2:] == pytest.approx(_predict_language(row.text, profiles))
    assert {row.doc_id: row.lang_pred for row in rows if row.doc_id in (-6, 1, 2)} == {
        -6: "und",
        1: "bb",
        2: "bb",
    }


def test_language_is_undetermined_without_training_data(spark):
    profiles = fit_language_profiles(make_documents_df(spark, []))
    assert profiles.identify(make_documents_df(spark, [Document(1, "ka")])).select(
        "lang_pred", "score"
    ).first() == ("und", 0)
    assert profiles.identify(make_documents_df(spark, [])).collect() == []


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions_pdf = queries.predicted_languages(spark, sample_dir).toPandas()
    predictions_pdf = predictions_pdf.merge(
        pd.read_parquet(f"{sample_dir}/documents.parquet"), how="right"
    )
    assert list(predictions_pdf.held_out) == [
        is_held_out(doc_id, 3) for doc_id in predictions_pdf.doc_id
    ]
    assert (predictions_pdf.lang == predictions_pdf.lang_pred)[
        predictions_pdf.held_out
    ].mean() >= 0.97
    assert predictions_pdf.score.between(0, 1).all()
