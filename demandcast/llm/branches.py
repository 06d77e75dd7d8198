"""Per-task building, pruning and scoring of suffix tree branches.

A window is a matrix column of symbols: a token followed by its preceding words, nearest first, padded with ``UNKNOWN``
where its context ends. Windows with the same nearest word form one branch, which is independent of all other branches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd

from demandcast.llm.arrays import mix64
from demandcast.llm.lexicon import START, UNKNOWN, SymbolCounts

# Additive smoothing constant applied to every word count, including unseen words.
PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class TreeSettings:
    """Pruning and smoothing parameters for the suffix tree.

    A context has up to ``depth`` words and must occur at least ``least_context_count`` times. The leave-one-out
    estimate of its Kullback-Leibler divergence from its suffix must be at least ``least_divergence`` nats; the estimate
    is zero for a context seen once. The suffix's distribution acts as a prior worth ``smoothing`` observations per
    distinct token seen after the context.
    """

    depth: int = 3
    least_context_count: int = 2
    least_divergence: float = 0.01
    smoothing: float = 2.0


class Level(NamedTuple):
    """One tree level: the contexts of a given length, their continuations, and the count of each continuation.

    Contexts and continuations are sorted codes of the form ``index * vocabulary size + symbol``. A context encodes the
    index of its suffix and its farthest word; a continuation encodes the index of its context and its token.
    """

    contexts: np.ndarray
    continuations: np.ndarray
    counts: np.ndarray


def build_windows(
    symbols: np.ndarray, symbol_limit: int, vocab: SymbolCounts, settings: TreeSettings
) -> tuple:
    """Return the context windows and the index of the text that each comes from.

    Only includes windows whose nearest word meets the minimum context count and has a symbol below ``symbol_limit``.
    """
    is_start = symbols == START
    frequent = np.where(
        symbols < vocab.first_below(settings.least_context_count), symbols, UNKNOWN
    )
    positions = 1 + np.flatnonzero(
        ~is_start[1:] & (frequent[:-1] != UNKNOWN) & (frequent[:-1] < symbol_limit)
    )
    windows = [symbols[positions], frequent[positions - 1]]
    for offset in range(2, settings.depth + 1):
        windows.append(
            np.where(
                windows[-1] > START,
                frequent.take(positions - offset, mode="clip"),
                UNKNOWN,
            )
        )
    return np.array(windows), np.cumsum(is_start)[positions] - 1


def hash_contexts(windows: np.ndarray) -> np.ndarray:
    """Hash each window's context at every context length."""
    return np.array(list(accumulate(windows[1:], longer_keys)))


def longer_keys(keys: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the hash keys of sequences extended by one symbol. The empty sequence has key 0."""
    return mix64(keys.view(np.uint64)).view(np.int64) + symbols


def grow(
    windows: np.ndarray,
    shared_keys: np.ndarray,
    vocab: SymbolCounts,
    settings: TreeSettings,
) -> Iterator[tuple[Level, np.ndarray]]:
    """Build and prune a set of branches, yielding each level with the subset of ``shared_keys`` that it retains.

    ``windows`` has two extra trailing rows: each window's count, and the length up to which its contexts are already
    counted by other windows. Contexts in ``shared_keys`` (the tree's trunk) are never pruned, since a branch in another
    task may need them.
    """
    tokens = windows[0]
    weights = windows[-2]
    counted_depth = windows[-1]
    active = np.arange(len(tokens))
    context_idx = np.zeros(len(tokens), np.int64)
    keys = np.zeros(1, np.int64)
    suffix_probs = (vocab.of(tokens) - PSEUDO_COUNT) / (vocab.tokens - PSEUDO_COUNT)
    candidate_levels = []
    for length in range(1, settings.depth + 1):
        contexts, context_idx = np.unique(
            context_idx * vocab.size + windows[length][active], return_inverse=True
        )
        continuations, continuation_idx = np.unique(
            context_idx * vocab.size + tokens[active], return_inverse=True
        )
        counts = np.bincount(
            continuation_idx, weights[active] * (counted_depth[active] < length)
        )
        parent_idx = continuations // vocab.size
        context_counts = np.bincount(parent_idx, counts)
        prior_probs = np.empty(len(counts))
        prior_probs[continuation_idx] = suffix_probs
        totals = context_counts[parent_idx]
        prior_weight = settings.smoothing * np.bincount(parent_idx)[parent_idx]
        kl_terms = (
            counts
            / totals
            * np.log(
                ((counts - 1) / prior_probs + prior_weight)
                / (totals - 1 + prior_weight)
            )
        )
        is_candidate = context_counts >= settings.least_context_count
        is_divergent = is_candidate & (
            np.bincount(parent_idx, kl_terms) >= settings.least_divergence
        )
        keys = longer_keys(keys[contexts // vocab.size], contexts % vocab.size)
        candidate_levels.append(
            (
                Level(contexts, continuations, counts.astype(np.int64)),
                is_divergent,
                keys,
            )
        )
        can_extend = is_candidate[context_idx] & (
            windows[length + 1][active] != UNKNOWN
        )
        active = active[can_extend]
        context_idx = context_idx[can_extend]
        suffix_probs = ((counts - PSEUDO_COUNT) / (totals - PSEUDO_COUNT))[
            continuation_idx[can_extend]
        ]
    return _prune_levels(candidate_levels, shared_keys, vocab.size)


def _prune_levels(
    candidate_levels: list[tuple], shared_keys: np.ndarray, size: int
) -> Iterator[tuple[Level, np.ndarray]]:
    required_suffixes = []
    for level, is_retained, _ in reversed(candidate_levels):
        is_retained[required_suffixes] = True
        required_suffixes = level.contexts[is_retained] // size

    def reindex(codes: np.ndarray, index_map: np.ndarray) -> np.ndarray:
        return index_map[codes // size] * size + codes % size

    index_map = np.zeros(1, np.int64)
    for level, is_retained, keys in candidate_levels:
        is_shared = np.isin(keys, shared_keys)
        context_mask = is_retained | is_shared
        contexts, index_map = (
            reindex(level.contexts[context_mask], index_map),
            np.cumsum(context_mask) - 1,
        )
        continuation_mask = context_mask[level.continuations // size]
        pruned_level = Level(
            contexts,
            reindex(level.continuations[continuation_mask], index_map),
            level.counts[continuation_mask],
        )
        yield pruned_level, keys[is_retained & is_shared]


def compute_level_weights(
    levels: Sequence[Level], vocab: SymbolCounts, smoothing: float
) -> Iterator[tuple]:
    """Yield each level with its context backoff weights and continuation weights, as additive log10 terms."""
    prev_continuations, probs = None, None
    for level in levels:
        parent_idx, tokens = np.divmod(level.continuations, vocab.size)
        if prev_continuations is None:
            prior_probs = (vocab.of(tokens) + PSEUDO_COUNT) / (
                vocab.tokens + PSEUDO_COUNT * (vocab.distinct_tokens + 1)
            )
        else:
            prior_probs = probs[
                prev_continuations.searchsorted(
                    level.contexts[parent_idx] // vocab.size * vocab.size + tokens
                )
            ]
        totals = np.bincount(parent_idx, level.counts)
        prior_weight = smoothing * np.bincount(parent_idx)
        prior_counts = prior_weight[parent_idx] * prior_probs
        prev_continuations = level.continuations
        probs = (level.counts + prior_counts) / (totals + prior_weight)[parent_idx]
        yield level, np.log10(prior_weight / (totals + prior_weight)), np.log10(
            1 + level.counts / prior_counts
        )


def compute_log_prob_gains(
    windows: np.ndarray, weighted_levels: Sequence[tuple], size: int
) -> np.ndarray:
    """Return the gain in log10 probability that each window's token gets from its longest matching context."""
    gains = np.zeros(windows.shape[1])
    active = np.arange(windows.shape[1])
    context_idx = np.zeros_like(active)
    for symbols, (level, backoffs, weights) in zip(windows[1:], weighted_levels):
        context_idx = pd.Index(level.contexts).get_indexer(
            context_idx * size + symbols[active]
        )
        active = active[context_idx >= 0]
        context_idx = context_idx[context_idx >= 0]
        continuation_idx = pd.Index(level.continuations).get_indexer(
            context_idx * size + windows[0][active]
        )
        gains[active] += backoffs[context_idx] + np.append(weights, 0)[continuation_idx]
    return gains
