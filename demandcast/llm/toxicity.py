"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The model is a logistic regression over words and word stems associated with the toxic label. Abusive texts often name
their targets, so a naive fit learns that mentioning a group is toxic. To counter this bias, every identity term in a
labelled text is swapped with each other term in its group and the squared logit difference is added to the loss, which
shifts the weight onto the abusive terms.

A text's score is the maximum over its passages, and weights are constrained to be non-negative. As a result, benign
padding cannot mask abuse, and weak signals do not accumulate over a long text. The minority class is upweighted in the
loss so that clean examples do not dominate a small number of toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    iter_text_slices,
)
from demandcast.llm.identity_terms import IDENTITY_GROUPS
from demandcast.llm.relations import (
    sample_by_id,
    scratch_tables,
    sanitized_text,
    with_arrow_columns,
)
from demandcast.llm.words import ALPHANUMERIC_TABLE, WordSpans

TOXICITY_THRESHOLD = 0.7

# Prefix lengths in bytes. A word longer than one of these is also counted under that prefix (its stem).
STEM_BYTE_LENGTHS = range(4, 9)

# Sliding window stride in words. Each passage is two strides long.
PASSAGE_STRIDE = 200

# G-test critical values for feature selection: p = 0.001 by default, relaxed to p = 0.005 if the term is repeated
# within a toxic text, because a rare word that appears by chance is seldom repeated.
MIN_CHI_SQUARED = 10.83
MIN_CHI_SQUARED_IF_REPEATED = 7.88

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class ToxicitySettings:
    """Sampling and regularisation settings for training.

    Training uses a seeded sample of at most ``most_examples`` distinct labelled texts and all their candidate terms.
    ``pairing`` weights the logit pairing penalty; ``sparsity`` and ``ridge`` are the L1 and L2 penalties.
    """

    most_examples: int = 50_000
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS
    pairing: float = 5.0
    sparsity: float = 0.1
    ridge: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class TermVocabulary:
    """Hashes of the words and stems used as features. The first ``identities`` entries are identity terms."""

    hashes: pd.Index
    identities: int

    def occurrences(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of every word and stem, known or not. Identity terms are not stemmed."""
        hashes = words.hashes().view(np.int64)
        is_non_identity = self.hashes[: self.identities].get_indexer(hashes) < 0
        parts = [(np.arange(len(hashes)), hashes)]
        for length in STEM_BYTE_LENGTHS:
            word_indices = np.flatnonzero(is_non_identity & (words.lengths > length))
            parts.append(
                (word_indices, ~words.hashes(length).view(np.int64)[word_indices])
            )
        return tuple(np.concatenate(column) for column in zip(*parts))

    def counts(
        self, words: WordSpans, *span_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (span id, term id, count) arrays for known terms. Each ``span_ids`` array has one entry per word."""
        word_indices, hashes = self.occurrences(words)
        term_ids = self.hashes.get_indexer(hashes)
        word_indices, term_ids = word_indices[term_ids >= 0], term_ids[term_ids >= 0]
        keys, counts = np.unique(
            [ids[word_indices] << 32 | term_ids for ids in span_ids], return_counts=True
        )
        return keys >> 32, keys & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over log-scaled term counts."""

    terms: TermVocabulary
    weights: np.ndarray
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each full text is toxic. Requires no shuffle.

        Null and empty texts score the same as a text with no known terms. Scores depend only on the text, so duplicates
        score the same. An existing ``score`` column is replaced, and empty input produces empty output.
        """

        def score_batches(arrays: Iterator[pa.Array]) -> Iterator[list[np.ndarray]]:
            return (
                [_sigmoid(self._logits(_split(texts)))]
                for texts in iter_text_slices(arrays)
            )

        return with_arrow_columns(
            documents, sanitized_text(), "score double", score_batches
        )

    def keep_civil(
        self, documents: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the documents that score below the threshold, preserving the input columns."""
        scored_df = self.score(
            documents.select("text", F.struct("*").alias("document"))
        )
        return scored_df.where(F.col("score") < threshold).select("document.*")

    def _logits(self, words: WordSpans) -> np.ndarray:
        offsets = lengths_to_offsets(words.counts // PASSAGE_STRIDE + 2)
        first_passage_ids = (
            offsets[:-1].repeat(words.counts)
            + segment_positions(words.counts) // PASSAGE_STRIDE
        )
        passage_ids, term_ids, counts = self.terms.counts(
            words, first_passage_ids, first_passage_ids + 1
        )
        passage_scores = np.bincount(
            passage_ids, self.weights[term_ids] * _log_scale_counts(counts), offsets[-1]
        )
        return self.intercept + np.maximum.reduceat(passage_scores, offsets[:-1])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a classifier on the full texts of the documents whose ``toxic`` label is 0 or 1.

    Term counting and feature selection run in Spark; only the selected terms' counts are collected to the driver. Other
    label values are ignored. An id with conflicting labels is treated as toxic, and its label applies to all its texts.
    Texts are deduplicated before sampling, and an example is toxic if at least half of its labelled duplicates are.
    With no labels, every text scores 0.5.
    """
    identity_vocab = _hash_identity_terms(settings.identity_groups)
    with scratch_tables() as materialize:
        labels_df = (
            labels.where(F.col("toxic").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        texts_df = documents.select(
            F.col("doc_id").alias("owner"), sanitized_text().alias("text")
        )
        # From here on, doc_id is the hash of the text.
        texts_df = texts_df.withColumn("doc_id", F.xxhash64("text"))
        text_labels_df = materialize(
            texts_df.drop("text")
            .join(labels_df.withColumnRenamed("doc_id", "owner"), "owner")
            .groupBy("doc_id")
            .agg(
                F.min("owner").alias("owner"),
                (F.avg("toxic") >= 0.5).cast("long").alias("toxic"),
            )
        )
        sample_df = sample_by_id(text_labels_df, settings.most_examples, settings.seed)
        examples = materialize(
            texts_df.join(F.broadcast(sample_df), ["doc_id", "owner"])
            .drop("owner")
            .distinct()
        )
        candidates = pd.Index(_select_candidate_terms(examples, identity_vocab))
        vocab = TermVocabulary(
            identity_vocab.hashes.append(candidates).unique(), identity_vocab.identities
        )
        targets, term_counts = _collect_term_counts(examples, vocab)
    penalty = build_swap_penalty_matrix(
        term_counts, [len(group) for group in settings.identity_groups]
    )
    return ToxicityModel(
        vocab,
        *_run_coordinate_descent(
            targets, term_counts, settings.pairing * penalty, settings
        ),
    )


def build_swap_penalty_matrix(
    term_counts: Sequence[pd.Series], group_sizes: Sequence[int]
) -> np.ndarray:
    """Build the matrix Q such that w'Qw sums the mean squared logit change of a swap over all identity mentions.

    ``term_counts`` holds each term's counts by example. A swap moves a term's full count in an example to another term.
    """
    penalty = np.zeros((sum(group_sizes), sum(group_sizes)))
    for start, end in pairwise(lengths_to_offsets(group_sizes)):
        for src, dst in permutations(range(start, end), 2):
            if len(term_counts[src]):
                n_src = term_counts[src]
                n_dst = term_counts[dst].reindex(term_counts[src].index, fill_value=0)
                deltas = np.array(
                    [
                        -_log_scale_counts(n_src),
                        _log_scale_counts(n_src + n_dst) - _log_scale_counts(n_dst),
                    ]
                )
                penalty[np.ix_([src, dst], [src, dst])] += (
                    deltas @ deltas.T / (end - start - 1)
                )
    return penalty


def _split(texts: pa.Array) -> WordSpans:
    cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return WordSpans.split(pc.utf8_lower(cleaned_texts), ALPHANUMERIC_TABLE)


def _log_scale_counts(counts: np.ndarray) -> np.ndarray:
    return np.log2(1.0 + counts)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _hash_identity_terms(groups: Sequence[Sequence[str]]) -> TermVocabulary:
    words = _split(pa.array([term for group in groups for term in group], pa.string()))
    hashes = pd.Index(words.hashes().view(np.int64))
    if (words.counts != 1).any() or not hashes.is_unique:
        raise ValueError("identity terms must be single words, each listed once")
    return TermVocabulary(hashes, len(hashes))


def _select_candidate_terms(
    examples: DataFrame, identity_vocab: TermVocabulary
) -> np.ndarray:
    """Return the hashes of terms significantly associated with the toxic label, by descending G statistic."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, 2 << 20):
            words = _split(batch["text"])
            word_indices, hashes = identity_vocab.occurrences(words)
            term_ids, hashes = pd.factorize(hashes)
            keys, counts = np.unique(
                segment_ids(words.counts)[word_indices] << 32 | term_ids,
                return_counts=True,
            )
            term_ids, is_toxic = (
                keys & 0xFFFFFFFF,
                batch["toxic"].to_numpy()[keys >> 32] == 1,
            )
            toxic, clean = (
                np.bincount(term_ids[mask], minlength=len(hashes))
                for mask in (is_toxic, ~is_toxic)
            )
            is_repeated = (
                np.bincount(term_ids[is_toxic & (counts > 1)], minlength=len(hashes))
                > 0
            )
            yield pa.record_batch(
                {
                    "term": hashes,
                    "toxic": toxic,
                    "clean": clean,
                    "repeated": is_repeated,
                }
            )

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (toxic + clean))).otherwise(0)
            for count in (toxic, clean)
        )

    total_toxic, total_clean = map(
        F.lit,
        examples.select(*(F.count_if(F.col("toxic") == y) for y in (1, 0))).first(),
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    alt_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    critical_value = F.when(F.col("repeated"), MIN_CHI_SQUARED_IF_REPEATED).otherwise(
        MIN_CHI_SQUARED
    )
    candidates_df = (
        examples.mapInArrow(
            count_doc_frequencies, "term long, toxic long, clean long, repeated boolean"
        )
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.bool_or("repeated").alias("repeated"),
        )
        .withColumn(
            "evidence",
            2 * (alt_log_likelihood - log_likelihood(total_toxic, total_clean)),
        )
        .where(
            (toxic * total_clean > clean * total_toxic)
            & (F.col("evidence") >= critical_value)
        )
        .orderBy(F.desc("evidence"), "term")
    )
    return candidates_df.toArrow()["term"].to_numpy()


def _collect_term_counts(
    examples: DataFrame, vocab: TermVocabulary
) -> tuple[np.ndarray, list[pd.Series]]:
    """Collect the labels and, for each term, a Series of its non-zero counts indexed by example."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = _split(batch["text"])
            row_indices, *term_arrays = vocab.counts(words, segment_ids(words.counts))
            lengths = np.bincount(row_indices, minlength=len(batch))
            term_ids, counts = (
                to_list_array(array.astype(np.int32), lengths) for array in term_arrays
            )
            yield batch.select(["doc_id", "toxic"]).append_column(
                "terms", term_ids
            ).append_column("counts", counts)

    schema = "doc_id long, toxic long, terms array<int>, counts array<int>"
    table = examples.mapInArrow(count_terms, schema).toArrow().sort_by("doc_id")
    term_ids, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "counts")
    )
    row_indices = segment_ids(pc.list_value_length(table["terms"]).to_numpy())
    sorted_counts = pd.Series(counts, row_indices).iloc[
        np.argsort(term_ids, kind="stable")
    ]
    offsets = lengths_to_offsets(np.bincount(term_ids, minlength=len(vocab.hashes)))
    return table["toxic"].to_numpy(), [
        sorted_counts.iloc[start:end] for start, end in pairwise(offsets)
    ]


def _class_balance_weights(labels: np.ndarray) -> np.ndarray:
    """Weight each example by sqrt(majority count / class count). Full balancing would amplify label noise."""
    counts = np.bincount(labels, minlength=2)
    return np.sqrt(counts.max() / counts[labels])


def _run_coordinate_descent(
    labels: np.ndarray,
    term_counts: Sequence[pd.Series],
    swap_penalty: np.ndarray,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Fit weights and intercept by coordinate descent on the penalised log loss, clipping Newton steps to [-1, 1]."""
    features = [
        (counts.index.to_numpy(), _log_scale_counts(counts.to_numpy()))
        for counts in term_counts
    ]
    num_identity_terms = len(swap_penalty)
    weights = np.zeros(len(term_counts))
    # A pseudo-example with no terms and a target of 0.5 keeps the intercept finite.
    targets = np.append(labels, 0.5)
    logits = np.zeros(len(labels) + 1)
    sample_weights = np.append(_class_balance_weights(labels), 1)
    for iteration in range(_MAX_ITERATIONS):
        prev_params = np.append(weights, logits[-1])
        probs = _sigmoid(logits)
        logits -= np.clip(
            sample_weights
            @ (probs - targets)
            / (sample_weights @ (probs * (1 - probs))),
            -1,
            1,
        )
        is_full_pass = iteration % 10 == 0
        for term in range(len(weights)) if is_full_pass else np.flatnonzero(weights):
            rows, values = features[term]
            probs = _sigmoid(logits[rows])
            weighted_values = sample_weights[rows] * values
            gradient = (
                weighted_values @ (probs - targets[rows])
                + settings.sparsity
                + settings.ridge * weights[term]
            )
            hessian = (
                (weighted_values * values) @ (probs * (1 - probs))
                + settings.ridge
                + 1e-12
            )
            if term < num_identity_terms:
                gradient += 2 * swap_penalty[term] @ weights[:num_identity_terms]
                hessian += 2 * swap_penalty[term, term]
            step = max(min(-gradient / hessian, 1), -1, -weights[term])
            weights[term] += step
            logits[rows] += step * values
        if (
            is_full_pass
            and np.abs(np.append(weights, logits[-1]) - prev_params).max()
            < _CONVERGENCE_TOLERANCE
        ):
            break
    return weights, float(logits[-1])
