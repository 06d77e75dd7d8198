"""Test that the Kneser-Ney model matches a reference implementation and the quality filter drops only junk."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from demandcast.llm import kneser_ney, queries
from demandcast.llm.kneser_ney import BEGIN, END
from demandcast.llm.quality import QualitySettings, filter_by_quality, score_quality
from demandcast.llm.relations import document_key, sample_by_id
from demandcast.llm.words import WordSpans
from tests.llm.corpus import (
    Document,
    to_documents,
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    prose,
)

CLEAN_DOCS = [
    Document(n, prose(n, 150, lang), lang) for n, lang in enumerate(["aa", "bb"] * 100)
]

# Synthetic test data: deliberately corrupted texts.
JUNK_DOCS = [
    Document(1000, prose(1000).replace(" ", "$$$ ")),
    Document(1001, prose(1001).upper().replace(" ", "!! ")),
    Document(1002, " | ".join(str(random.Random(n).random()) for n in range(90)), "bb"),
    Document(1003, "spamword " * 200, None),
]


def _reference_kneser_ney_probability(
    sequences: list[list[int]], order: int, vocab_size: int
):
    """Return a function giving the probability of an n-gram's last symbol, using Chen and Goodman's recursion."""
    counts = {
        order: Counter(
            ngram for sequence in sequences for ngram in _padded_ngrams(sequence, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter()
        for ngram, count in counts[length + 1].items():
            counts[length][ngram[1:]] += count if ngram[1] == BEGIN else 1
    counts_by_context = defaultdict(list)
    discounts = {}
    for length, ngram_counts in counts.items():
        discounts[length] = [
            0,
            *kneser_ney.compute_modified_discounts(Counter(ngram_counts.values())),
        ]
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    @cache
    def probability(ngram: tuple) -> float:
        lower_order_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / vocab_size
        successor_counts = counts_by_context[ngram[:-1]]
        count = counts[len(ngram)][ngram]
        discount = discounts[len(ngram)]
        discounted_mass = sum(
            discount[min(successor_count, 3)] for successor_count in successor_counts
        )
        return (
            (count - discount[min(count, 3)] + discounted_mass * lower_order_prob)
            / sum(successor_counts)
            if successor_counts
            else lower_order_prob
        )

    return probability


def _padded_ngrams(symbols: list[int], order: int) -> list[tuple]:
    padded = [BEGIN] * (order - 1) + symbols + [END]
    return list(zip(*(padded[start:] for start in range(order))))


@pytest.mark.parametrize("order", [3, 4])
def test_sharded_joins_match_reference_probabilities(spark, order):
    model = kneser_ney.train_kneser_ney(
        make_documents_df(spark, CLEAN_DOCS[:60] + make_edge_case_documents()[:3]),
        order,
    )

    def encode(text: str | None) -> list[int]:
        return model.vocabulary.symbols(
            WordSpans.split(pa.array([text], pa.string()))
        ).tolist()

    vocab_size = model.vocabulary.size
    probability = _reference_kneser_ney_probability(
        [encode(doc.text) for doc in CLEAN_DOCS[:60] + make_edge_case_documents()[:3]],
        order,
        vocab_size,
    )
    context = _padded_ngrams(encode(CLEAN_DOCS[0].text), order)[9][:-1]
    assert sum(
        probability((*context, symbol)) for symbol in range(END, END + vocab_size)
    ) == pytest.approx(1)

    documents_df = make_documents_df(
        spark, CLEAN_DOCS[55:65] + JUNK_DOCS + make_edge_case_documents()
    )
    actual = {
        row.key: row[1:]
        for row in model.log_probabilities(documents_df, stripe_bytes=400_000).collect()
    }
    for key, text in documents_df.select(document_key(), "text").collect():
        ngrams = _padded_ngrams(encode(text), order)
        assert actual[key] == pytest.approx(
            (len(ngrams), sum(math.log10(probability(ngram)) for ngram in ngrams))
        )


def test_discounts_are_computed_from_counts_of_counts():
    assert kneser_ney.compute_modified_discounts(
        {1: 100, 2: 50, 3: 25, 4: 10}
    ) == pytest.approx((0.5, 1.25, 2.2))
    assert (
        kneser_ney.compute_modified_discounts({1: 5}) == kneser_ney.FALLBACK_DISCOUNTS
    )


def test_limits_use_per_language_quantiles_with_pooled_fallback(spark):
    settings = QualitySettings(lower_quantile=0.1, tolerance=1, allowance=0, order=2)
    scored_pdf = score_quality(
        make_documents_df(spark, CLEAN_DOCS + make_edge_case_documents()),
        spark.range(200).toDF("doc_id"),
        settings,
    ).toPandas()
    assert (
        len(scored_pdf) == len(CLEAN_DOCS + make_edge_case_documents())
        and scored_pdf.perplexity.notna().all()
    )
    trusted_pdf = scored_pdf[scored_pdf.doc_id.between(0, 199)]
    for lang, group_pdf in [*trusted_pdf.groupby("lang"), ("", trusted_pdf)]:
        quantile = np.quantile(group_pdf.perplexity, 0.1, method="inverted_cdf")
        assert scored_pdf.lower_limit[
            scored_pdf.lang.fillna("") == lang
        ].to_numpy() == pytest.approx(quantile, rel=0.003)
    within_limits = scored_pdf.perplexity.between(
        scored_pdf.lower_limit, scored_pdf.upper_limit
    )
    assert list(scored_pdf.kept) == list(within_limits & (scored_pdf.n_tokens > 1))


def test_drops_junk_and_empty_texts_and_preserves_other_rows(spark):
    near_duplicates = [
        Document(n, f"{CLEAN_DOCS[0].text} {prose(n, 3)}") for n in range(200, 240)
    ]
    non_junk_docs = CLEAN_DOCS + near_duplicates + make_edge_case_documents()
    documents_df = make_documents_df(spark, non_junk_docs + JUNK_DOCS)
    filtered_df = filter_by_quality(documents_df, spark.range(50, 230).toDF("doc_id"))
    assert filtered_df.dtypes == documents_df.dtypes
    assert to_documents(filtered_df) == sort_rows(
        doc for doc in non_junk_docs if (doc.text or "").split()
    )


@pytest.mark.parametrize(
    "documents", [[], [*JUNK_DOCS, Document(5, None)]], ids=["empty", "untrusted"]
)
def test_drops_only_empty_texts_without_trusted_documents(spark, documents):
    filtered_df = filter_by_quality(
        make_documents_df(spark, documents),
        spark.range(3).toDF("doc_id"),
        QualitySettings(order=2),
    )
    assert to_documents(filtered_df) == [doc for doc in documents if doc.text]


def test_all_trusted_documents_are_used_for_training_and_upper_limit(spark):
    settings = QualitySettings(
        upper_quantile=1,
        tolerance=1,
        allowance=0,
        order=2,
        least_calibration_documents=100,
    )
    documents_df = make_documents_df(spark, CLEAN_DOCS + JUNK_DOCS)
    rows = score_quality(
        documents_df, spark.range(200).toDF("doc_id"), settings
    ).collect()
    scores = []
    for fold_predicate in ("xxhash64(text, 0) % 2 = 0", "xxhash64(text, 0) % 2 != 0"):
        model = kneser_ney.train_kneser_ney(
            make_documents_df(spark, CLEAN_DOCS).where(fold_predicate), 2
        )
        scores += model.log_probabilities(documents_df.where(fold_predicate)).collect()
    expected = {row.key: 10 ** (-row.log_probability / row.n_tokens) for row in scores}
    assert {row.key: row.perplexity for row in rows} == pytest.approx(expected)
    # A language gets its own limits only if all 100 of its trusted documents are used for calibration.
    upper_limits = {row.lang: row.upper_limit for row in rows}
    assert upper_limits["aa"] != upper_limits["bb"] and upper_limits[None] == max(
        upper_limits["aa"], upper_limits["bb"]
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(5000).toDF("doc_id")
    sample, repartitioned_sample = (
        set(sample_by_id(df, 40, seed=1).collect())
        for df in (ids_df, ids_df.repartition(3))
    )
    assert sample == repartitioned_sample and len(sample) == 40


def test_query_agrees_with_quality_labels(spark, sample_dir):
    scored_pdf = (
        queries.quality_ratings(spark, sample_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
    )
    retention_rates = scored_pdf.groupby("quality").kept.mean()
    assert retention_rates[1] >= 0.98 and retention_rates[0] <= 0.2
