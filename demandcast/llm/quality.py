"""Perplexity-based quality filter using a language model trained on trusted text.

Low-quality text has either much higher perplexity than trusted text in the same language (markup, random symbols) or
much lower perplexity (a few repeated words). Each language therefore gets a lower and an upper limit, derived from the
perplexity quantiles of its trusted documents. There is no fixed rejection rate: a corpus that is as good as the trusted
text is kept in full.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.kneser_ney import train_kneser_ney
from demandcast.llm.relations import (
    Materializer,
    broadcast_if_small,
    document_key,
    join_on_document_key,
    scratch_tables,
    short_lived_shuffles,
)
from demandcast.sources.folders import stage, staged

# Quantiles are computed on log10 perplexity, discretized into bins of this width.
_QUANTILE_BIN_WIDTH = 0.001
_LIMIT_COLUMNS = ("lower_limit", "upper_limit")


@dataclass(frozen=True)
class QualitySettings:
    """Settings for model training and perplexity limit calibration.

    Texts are split into two folds using ``seed``, and each fold is scored by a model trained on all its trusted texts.
    The upper limit is ``tolerance`` times the ``upper_quantile`` of the out-of-fold perplexities of trusted documents
    with at least one word. The lower limit is the ``lower_quantile`` of all trusted documents divided by ``tolerance``.
    That quantile is deliberately extreme, because the model nearly memorizes good texts that are heavily duplicated.

    A language with fewer than ``least_calibration_documents`` trusted documents falls back to limits pooled across all
    languages. Perplexity is noisy over a few tokens, so a text's total log10 probability may fall outside its limits by
    up to ``allowance``, which effectively widens them only for short texts.
    """

    order: int = 3
    lower_quantile: float = 0.001
    upper_quantile: float = 0.98
    tolerance: float = 1.5
    allowance: float = 10.0
    least_calibration_documents: int = 30
    seed: int = 0


def score_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Score the full text of each document, given the ``doc_id`` of every trusted document.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, the ``lower_limit`` and ``upper_limit`` for the
    document's language and length, and ``kept``, which is true if the perplexity is within the limits (inclusive). The
    last column, ``key``, is a hash of the id and text.

    Null or empty text has only the end-of-text token and is rejected. A null language is treated as its own language.
    Unless both folds contain trusted text, the limits are null and every text with at least one word is kept. Duplicate
    rows each get the same score, extra columns are ignored, and empty input returns no rows.
    """
    with short_lived_shuffles(documents.sparkSession), scratch_tables() as materialize:
        doc_keys = materialize(documents.select("doc_id", "lang", document_key()))
        trusted_ids = materialize(
            trusted_ids.select("doc_id")
            .distinct()
            .join(doc_keys.select("doc_id").distinct(), "doc_id", "semi")
        )
        trusted_docs = documents.join(
            broadcast_if_small(trusted_ids), "doc_id", "semi"
        ).select("doc_id", "text")
        is_first_fold = F.xxhash64("text", F.lit(settings.seed)) % 2 == 0
        folds = is_first_fold, ~is_first_fold
        in_fold, out_of_fold = zip(
            *(
                _score_fold(documents, trusted_docs, fold, settings.order, materialize)
                for fold in folds
            )
        )
        is_calibration_row = (F.col("n_tokens") > 1) & F.lit(
            not any(df.isEmpty() for df in out_of_fold)
        )
        held_out = (
            out_of_fold[0]
            .union(out_of_fold[1])
            .filter(is_calibration_row)
            .select("key", _perplexity().alias("unseen_perplexity"))
        )
        scored = materialize(
            doc_keys.join(in_fold[0].union(in_fold[1]), "key")
            .join(trusted_ids.withColumn("trusted", F.lit(True)), "doc_id", "left")
            .join(held_out, "key", "left")
            .withColumn("perplexity", _perplexity())
        )
        margin_factor = F.pow(10.0, settings.allowance / F.col("n_tokens"))
        with_limits = _with_perplexity_limits(
            scored, settings, materialize
        ).withColumns(
            {
                "lower_limit": F.col("lower_limit") / margin_factor,
                "upper_limit": F.col("upper_limit") * margin_factor,
            }
        )
        is_within_limits = F.col("perplexity").between(
            F.col("lower_limit"), F.col("upper_limit")
        )
        is_kept = (
            (F.col("n_tokens") > 1) & F.coalesce(is_within_limits, F.lit(True))
        ).alias("kept")
        return stage(
            with_limits.select(
                "doc_id",
                "lang",
                "n_tokens",
                "perplexity",
                *_LIMIT_COLUMNS,
                is_kept,
                "key",
            )
        )


def filter_by_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Drop documents whose id and text are rejected by :func:`score_quality`, preserving the input columns."""
    rejected = (
        score_quality(documents, trusted_ids, settings)
        .filter(~F.col("kept"))
        .select("doc_id", "key")
        .distinct()
    )
    return join_on_document_key(documents, rejected, "anti").select("record.*")


def _perplexity() -> Column:
    return F.pow(10.0, -F.col("log_probability") / F.col("n_tokens"))


def _score_fold(
    documents: DataFrame,
    trusted_docs: DataFrame,
    fold: Column,
    order: int,
    materialize: Materializer,
) -> list[DataFrame]:
    """Train on a fold's trusted texts, then score the fold's documents and the trusted documents outside it."""
    with scratch_tables() as materialize_scratch:
        with staged(trusted_docs.filter(fold).select("text").distinct()) as texts:
            model = train_kneser_ney(texts, order, materialize_scratch)
        return [
            materialize(model.log_probabilities(df))
            for df in (documents.filter(fold), trusted_docs.filter(~fold))
        ]


def _with_perplexity_limits(
    scored: DataFrame, settings: QualitySettings, materialize: Materializer
) -> DataFrame:
    """Add each row's limits. Quantile state is one count per bin, so it is combined map-side and stays small."""
    in_fold_bin, held_out_bin = (
        F.floor(F.log10(name) / _QUANTILE_BIN_WIDTH)
        for name in ("perplexity", "unseen_perplexity")
    )
    trusted_bins = scored.filter("trusted").select(
        "lang", in_fold_bin.alias("step"), held_out_bin.alias("unseen")
    )
    lower_bin = F.expr(
        f"percentile_disc({settings.lower_quantile}) WITHIN GROUP (ORDER BY step)"
    )
    upper_bin = (
        F.expr(
            f"percentile_disc({settings.upper_quantile}) WITHIN GROUP (ORDER BY unseen)"
        )
        + 1
    )
    limit_aggs = [
        (F.pow(10.0, lower_bin * _QUANTILE_BIN_WIDTH) / settings.tolerance).alias(
            "lower_limit"
        ),
        (F.pow(10.0, upper_bin * _QUANTILE_BIN_WIDTH) * settings.tolerance).alias(
            "upper_limit"
        ),
        F.count("unseen").alias("unseen"),
    ]
    by_language = trusted_bins.groupBy(F.col("lang").alias("language")).agg(*limit_aggs)
    pooled = trusted_bins.agg(*limit_aggs).first()
    language_limits = materialize(
        by_language.filter(F.col("unseen") >= settings.least_calibration_documents)
    )
    with_limits = scored.join(
        language_limits, F.col("lang").eqNullSafe(F.col("language")), "left"
    )
    return (
        with_limits.fillna({name: pooled[name] for name in _LIMIT_COLUMNS})
        if pooled.unseen
        else with_limits
    )
