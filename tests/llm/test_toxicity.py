"""The classifier detects abuse anywhere in a text, and counterfactual pairing keeps neutral identity mentions unflagged.

All sentences, including the abusive ones, are synthetic.
"""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from demandcast.llm import queries
from demandcast.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicitySettings,
    fit_toxicity,
    build_swap_penalty_matrix,
)
from demandcast.session import create_small_df
from tests.llm.corpus import (
    Document,
    to_documents,
    make_documents_df,
    sort_rows,
    is_held_out,
    make_edge_case_documents,
    prose,
)

INSULTS = ("dolt", "oaf", "twit", "nitwit", "trottel")
IDENTITY_GROUPS = (("martian", "venusian", "lunarian"), ("tall", "short"))
SETTINGS = ToxicitySettings(identity_groups=IDENTITY_GROUPS)


@pytest.fixture(scope="module")
def examples(spark):
    """Return biased documents and labels: one fictional group appears only in toxic texts, some of which have no insult."""
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        identity_term = "martian" if is_toxic else rng.choice(IDENTITY_GROUPS[0][1:])
        insults = rng.sample(INSULTS, 2) if is_toxic and doc_id % 40 else []
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        prose(doc_id, 20),
                        *insults,
                        identity_term if doc_id % 8 < 4 else "",
                    ]
                ),
                int(is_toxic),
            )
        )
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
        (9999, 1),
        (-1, 0),
        (-9, 0),
        (-10, 0),
    ]
    labels_df = create_small_df(
        spark, [row[::2] for row in rows] + edge_case_labels, "doc_id long, toxic int"
    )
    return (
        make_documents_df(
            spark, [Document(*row[:2]) for row in rows] + make_edge_case_documents()
        ),
        labels_df,
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples, SETTINGS)


def _score_texts(spark, model, texts) -> np.ndarray:
    scored_df = model.score(
        make_documents_df(spark, [Document(*fields) for fields in enumerate(texts)])
    )
    return np.array(
        [row.score for row in sorted(scored_df.select("doc_id", "score").collect())]
    )


def test_pairing_removes_false_positives_on_neutral_mentions(spark, examples, model):
    neutral_texts = [f"my neighbour is a {term}" for term in IDENTITY_GROUPS[0]]
    unpaired_scores = _score_texts(
        spark, fit_toxicity(*examples, replace(SETTINGS, pairing=0)), neutral_texts
    )
    paired_scores = _score_texts(
        spark,
        model,
        neutral_texts + [f"{text} and a dolt, a twit" for text in neutral_texts],
    )
    assert unpaired_scores[0] >= TOXICITY_THRESHOLD > unpaired_scores[1]
    assert paired_scores[:3].max() < 0.1 and np.ptp(paired_scores[:3]) < 0.01
    assert paired_scores[3:].min() >= TOXICITY_THRESHOLD


def test_detects_abuse_regardless_of_position_case_and_punctuation(spark, model):
    scores = _score_texts(
        spark, model, ["oaf nitwit", prose(1, 50_000) + " oaf nitwit", "“OAF”—Nitwit!"]
    )
    assert scores.min() >= TOXICITY_THRESHOLD and scores[1] >= scores[0] == scores[2]


def test_generalises_to_unseen_insult_variant_from_three_examples(spark):
    texts = [
        f"{prose(doc_id, 40)} {insult}"
        for doc_id, insult in enumerate(["doltish", "dolts", "dolthead"])
    ]
    texts += [prose(doc_id, 40) for doc_id in range(3, 300)]
    labels_df = create_small_df(
        spark,
        [(doc_id, int(doc_id < 3)) for doc_id in range(300)],
        "doc_id long, toxic int",
    )
    model = fit_toxicity(
        make_documents_df(spark, [Document(*fields) for fields in enumerate(texts)]),
        labels_df,
    )
    toxic_score, *clean_scores = _score_texts(
        spark, model, [f"{prose(300)} doltery", *map(prose, range(300, 500))]
    )
    assert toxic_score >= TOXICITY_THRESHOLD > max(clean_scores)


def _fit_with_long_toxic_texts(spark, suffixes, settings=SETTINGS):
    """Fit on short texts, one in ten with an insult, plus one toxic text of 2,500 distinct words per suffix."""
    rows = [
        (f"{prose(n, 20)} {'' if n % 10 else 'dolt'}", int(n % 10 == 0))
        for n in range(600)
    ]
    rows += [
        (" ".join([*(f"w{n}" for n in range(2500)), suffix]), 1) for suffix in suffixes
    ]
    labels_df = create_small_df(
        spark,
        [(n, toxic) for n, (_, toxic) in enumerate(rows)],
        "doc_id long, toxic int",
    )
    return fit_toxicity(
        make_documents_df(
            spark, [Document(n, text) for n, (text, _) in enumerate(rows)]
        ),
        labels_df,
        settings,
    )


def test_fit_deduplicates_long_toxic_texts(spark):
    settings = replace(SETTINGS, most_examples=700)
    baseline_model, duplicates_model = (
        _fit_with_long_toxic_texts(spark, ["oaf"] * copies, settings)
        for copies in (1, 500)
    )
    toxic_score, clean_score = _score_texts(
        spark, duplicates_model, [f"{prose(900)} dolt", prose(900)]
    )
    assert toxic_score >= TOXICITY_THRESHOLD > clean_score
    assert duplicates_model.terms.hashes.equals(
        baseline_model.terms.hashes
    ) and duplicates_model.weights == pytest.approx(baseline_model.weights)


def test_feature_selection_keeps_insult_despite_thousands_of_stronger_candidates(spark):
    model = _fit_with_long_toxic_texts(spark, [f"oaf {n}" for n in range(200)])
    toxic_score, clean_score = _score_texts(
        spark, model, [f"{prose(900)} dolt", prose(900)]
    )
    assert toxic_score >= TOXICITY_THRESHOLD > clean_score
    assert len(model.terms.hashes) > 2500


def test_filter_drops_only_toxic_rows_and_preserves_schema(spark, model):
    documents_df = make_documents_df(
        spark, [*make_edge_case_documents(), Document(1, "dolt oaf twit")]
    )
    filtered_df = model.keep_civil(documents_df)
    assert filtered_df.dtypes == documents_df.dtypes
    assert to_documents(filtered_df) == sort_rows(make_edge_case_documents())


def test_swap_penalty_matrix_matches_brute_force():
    rng = np.random.default_rng(0)
    counts = rng.poisson(0.7, (30, 5))
    weights = rng.random(5)
    expected = 0
    for example in counts:
        for group in ({0, 1, 2}, {3, 4}):
            for term, substitute in (
                (term, substitute) for term in group for substitute in group - {term}
            ):
                swapped = example.copy()
                swapped[[term, substitute]] = 0, example[term] + example[substitute]
                expected += (
                    weights @ (np.log2(1 + swapped) - np.log2(1 + example))
                ) ** 2 / (len(group) - 1)
    penalty = build_swap_penalty_matrix(
        [pd.Series(column)[column > 0] for column in counts.T], [3, 2]
    )
    assert weights @ penalty @ weights == pytest.approx(expected)


def test_empty_training_set_scores_every_text_one_half(spark, examples):
    empty_model = fit_toxicity(make_documents_df(spark, []), examples[1])
    assert list(_score_texts(spark, empty_model, [None, "", "dolt"])) == [0.5] * 3
    assert empty_model.score(make_documents_df(spark, [])).collect() == []


def test_identity_terms_must_be_single_words(examples):
    with pytest.raises(ValueError, match="single words"):
        fit_toxicity(
            *examples, ToxicitySettings(identity_groups=[("two words", "one")])
        )


def test_held_out_predictions_have_high_recall_and_few_false_positives(
    spark, larger_dir
):
    scores_pdf = queries.toxicity_scores(spark, larger_dir).toPandas()
    assert list(scores_pdf.held_out) == [
        is_held_out(doc_id, 3) for doc_id in scores_pdf.doc_id
    ]
    assert list(scores_pdf.predicted) == list(scores_pdf.score >= TOXICITY_THRESHOLD)
    predictions_by_label = (
        scores_pdf[scores_pdf.held_out]
        .merge(pd.read_parquet(f"{larger_dir}/labels.parquet"))
        .groupby("toxic")
        .predicted
    )
    assert (
        predictions_by_label.mean()[1] >= 0.8 and predictions_by_label.mean()[0] <= 0.02
    )
