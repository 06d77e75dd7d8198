"""Test suffix tree counts and scores against brute force, probability normalisation and context pruning."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest

from demandcast.llm import queries
from demandcast.llm.suffix_tree import TreeSettings, fit_suffix_tree
from tests.llm.corpus import (
    Document,
    make_documents_df,
    sort_rows,
    is_held_out,
    make_edge_case_documents,
    prose,
    split_words,
)

TRAINING_DOCUMENTS = [
    Document(n, prose(n, 200, lang)) for n, lang in enumerate(["aa", "bb"] * 100)
] + make_edge_case_documents()[:3]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model in which many words are too rare to be broadcast."""
    return fit_suffix_tree(
        make_documents_df(spark, TRAINING_DOCUMENTS), broadcast_share=1e-4
    )


def _assert_matches_reference(rows, documents, train_docs) -> None:
    counts = Counter(
        token for doc in train_docs for token in [*split_words(doc.text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc in documents:
        token_counts = [counts[token] for token in [*split_words(doc.text), None]]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc.doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                base_score,
            )
        )
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in rows
    ]
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row[:4] == expected_row[:4] and actual_row[4] == pytest.approx(
            expected_row[4], rel=1e-9, abs=1e-9
        )


def test_scores_every_row_and_improves_on_unigram_baseline(spark, model):
    documents = [
        Document(n, prose(n, 200, "bb")) for n in range(500, 520)
    ] + make_edge_case_documents()
    rows = model.score(make_documents_df(spark, documents)).collect()
    assert model.rare_words.count() > 100
    _assert_matches_reference(rows, documents, TRAINING_DOCUMENTS)
    assert all(-math.inf < row.score < 0 for row in rows)
    assert all(row.score > row.base_score for row in rows if row.n_tokens > 100)


def _fit_reference_suffix_tree(train_docs):
    """Fit an in-memory tree and return a function for P(token | history). The start token is "" and the end token is None."""
    successor_counts = defaultdict(Counter)
    retained_contexts = set()
    for doc in train_docs:
        tokens = ["", *split_words(doc.text), None]
        for position in range(1, len(tokens)):
            for length in range(min(position, 3) + 1):
                successor_counts[tuple(tokens[position - length : position])][
                    tokens[position]
                ] += 1
    totals = {context: counts.total() for context, counts in successor_counts.items()}
    for context in filter(None, successor_counts):
        total, prior_strength, divergence = (
            totals[context],
            2 * len(successor_counts[context]),
            0,
        )
        for token, count in successor_counts[context].items():
            parent_prob = (successor_counts[context[1:]][token] - 0.5) / (
                totals[context[1:]] - 0.5
            )
            leave_one_out_prob = (count - 1 + prior_strength * parent_prob) / (
                total - 1 + prior_strength
            )
            divergence += count / total * math.log(leave_one_out_prob / parent_prob)
        if divergence >= 0.01:
            retained_contexts.update(context[start:] for start in range(len(context)))

    def probability(history, token) -> float:
        prob = (successor_counts[()][token] + 0.5) / (
            totals[()] + 0.5 * (len(successor_counts[()]) + 1)
        )
        for length in range(1, len(history) + 1):
            if (context := tuple(history[-length:])) in retained_contexts:
                prior_strength = 2 * len(successor_counts[context])
                prob = (successor_counts[context][token] + prior_strength * prob) / (
                    totals[context] + prior_strength
                )
        return prob

    return probability


def test_scores_match_reference_tree_whose_probabilities_sum_to_one(spark, model):
    probability = _fit_reference_suffix_tree(TRAINING_DOCUMENTS)
    word_counts = Counter(
        word for doc in TRAINING_DOCUMENTS for word in split_words(doc.text)
    )
    top_words = [word for word, _ in word_counts.most_common(3)]
    for history in ([], top_words[:1], top_words[:2], top_words, [top_words[0]] * 4):
        assert sum(
            probability(["", *history], token)
            for token in [*word_counts, None, "unseen"]
        ) == pytest.approx(1)

    documents = TRAINING_DOCUMENTS + [
        Document(n, f"{prose(n, 200)} unseen {prose(-n)}") for n in range(500, 520)
    ]
    scores = {
        row.doc_id: row.score
        for row in model.score(make_documents_df(spark, documents)).collect()
    }
    for doc in documents:
        tokens = ["", *split_words(doc.text), None]
        token_probs = (
            probability(tokens[max(0, position - 3) : position], tokens[position])
            for position in range(1, len(tokens))
        )
        assert scores[doc.doc_id] == pytest.approx(
            sum(map(math.log10, token_probs)), rel=1e-9
        )


def test_learns_rare_phrase_in_large_corpus(spark):
    texts = ["walking home", "singing some"] * 5 + [prose(n, 1000) for n in range(100)]
    model = fit_suffix_tree(
        make_documents_df(spark, [Document(*fields) for fields in enumerate(texts)])
    )
    scored_df = model.score(
        make_documents_df(
            spark, [Document(1, "walking home"), Document(2, "walking some")]
        )
    )
    seen, unseen = sorted(scored_df.collect())
    assert (
        seen.base_score == pytest.approx(unseen.base_score)
        and seen.score > unseen.score + 2
    )


def test_retains_only_contexts_that_change_the_prediction(spark):
    def generate_text(seed: int) -> str:
        """Sample uniformly from four words, except that "a b" is always followed by "c" and "c b" never is."""
        rng, words = random.Random(seed), []
        for _ in range(400):
            words.append(
                rng.choice({"ab": "c", "cb": "abd"}.get("".join(words[-2:]), "abcd"))
            )
        return " ".join(words)

    settings = TreeSettings(least_divergence=0.2, least_context_count=201)
    model = fit_suffix_tree(
        make_documents_df(spark, [Document(n, generate_text(n)) for n in range(100)]),
        settings,
    )
    # "b" alone is a weak predictor, and is retained only as the suffix of "a b" and "c b".
    assert Counter(
        row.length for row in model.entries.where("kind = 'context'").collect()
    ) == {1: 1, 2: 2}
    scored_df = model.score(
        make_documents_df(spark, [Document(1, "d a b c d"), Document(2, "d a b d c")])
    )
    typical, impossible = sorted(scored_df.collect())
    assert (
        typical.base_score == pytest.approx(impossible.base_score)
        and typical.score > impossible.score + 2
    )


@pytest.mark.parametrize("least_divergence", [0.01, 0.5])
def test_sharding_frequent_contexts_preserves_entries_and_scores(
    spark, least_divergence
):
    # Synthetic skewed data: a heavily duplicated text, one repeated word, and uniform samples from three words.
    random_texts = [" ".join(random.Random(n).choices("abc", k=300)) for n in range(30)]
    texts = ["so it goes on"] * 400 + ["la " * 900] + random_texts
    texts += [f"{prose(n, 30)} so it {prose(-n, 9)}" for n in range(90)]
    documents_df = make_documents_df(
        spark, [Document(*fields) for fields in enumerate(texts)]
    )
    train_df = documents_df.where("doc_id % 5 != 1")
    settings = TreeSettings(least_divergence=least_divergence)
    baseline_model = fit_suffix_tree(train_df, settings)
    sharded_model = fit_suffix_tree(train_df, settings, shard_tokens=400)
    assert len(baseline_model.layout.trunk) == 0 and 0 < len(
        sharded_model.dropped
    ) < len(sharded_model.layout.trunk)
    assert sorted(sharded_model.score(documents_df).collect()) == sorted(
        baseline_model.score(documents_df).collect()
    )
    assert sorted(sharded_model.entries.collect()) == sorted(
        baseline_model.entries.collect()
    )


def test_fitting_and_scoring_read_fewer_rows_than_tokens(spark, rows_read):
    words = [f"w{n}" for n in range(300)]
    documents = [
        Document(n, " ".join(random.Random(n).choices(words, k=1000)))
        for n in range(100)
    ]
    documents_df = make_documents_df(spark, documents)
    assert (
        rows_read(lambda: fit_suffix_tree(documents_df).score(documents_df).collect())
        < 10_000
    )


def test_zero_depth_tree_returns_base_scores(spark):
    documents_df = make_documents_df(spark, TRAINING_DOCUMENTS[:20])
    rows = (
        fit_suffix_tree(documents_df, TreeSettings(depth=0), shard_tokens=40)
        .score(documents_df)
        .collect()
    )
    assert len(rows) == 20 and all(row.score == row.base_score for row in rows)


def test_model_fitted_on_empty_corpus_returns_finite_scores(spark):
    model = fit_suffix_tree(make_documents_df(spark, []), TreeSettings(depth=2))
    rows = model.score(make_documents_df(spark, make_edge_case_documents())).collect()
    _assert_matches_reference(rows, make_edge_case_documents(), [])
    assert all(-math.inf < row.score < 0 for row in rows)
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    documents = list(pd.read_parquet(f"{sample_dir}/documents.parquet").itertuples())
    rows = queries.text_likelihoods(spark, sample_dir).collect()
    _assert_matches_reference(
        rows, documents, [doc for doc in documents if not is_held_out(doc.doc_id, 5)]
    )
    assert all(row.held_out == is_held_out(row.doc_id, 5) for row in rows)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
