"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of length one to three, extracted from lowercased, space-padded runs
of letters. A document is assigned the language whose profile has the smallest out-of-place distance to its n-grams.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.arrays import iter_text_slices
from demandcast.llm.relations import collect_bounded, sanitized_text, with_arrow_columns

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Long texts are processed in windows of this many characters.
WINDOW_SIZE = 1 << 16

_CHARACTER_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """The rank of each n-gram (row) in each language (column). N-grams missing from a profile have rank ``size``."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, documents: DataFrame, max_ngrams: int = 300) -> DataFrame:
        """Add ``lang_pred`` and ``score``, based on the ``max_ngrams`` most frequent n-grams of each full text.

        The score is 1 minus the out-of-place distance divided by its maximum possible value. Texts that are null or
        have no letters get ``und`` and 0, as do all texts if no language was fitted. Frequency ties are broken by
        n-gram length and code point, and distance ties by language name. Results depend only on the text, so duplicates
        get the same prediction. Existing output columns are overwritten, and empty input gives empty output.
        """
        letter_bitmap = _build_letter_bitmap()

        def predict_batches(arrays: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
            is_letter = np.unpackbits(letter_bitmap).view(np.bool_)
            index = pd.Index(self.grams)
            ranks = np.vstack(
                [self.ranks, np.full(len(self.languages), self.size, self.ranks.dtype)]
            )

            def predict_language(text: str) -> tuple[str, float]:
                ngrams, counts = _count_ngrams(text, is_letter)
                if not len(ngrams) or not self.languages:
                    return UNDETERMINED, 0.0
                profile_ranks = ranks[
                    index.get_indexer(
                        ngrams[np.argsort(-counts, kind="stable")[:max_ngrams]]
                    )
                ]
                rank_diffs = np.minimum(
                    np.abs(profile_ranks - np.arange(len(profile_ranks))[:, None]),
                    self.size,
                )
                distances = np.where(
                    profile_ranks == self.size, self.size, rank_diffs
                ).sum(axis=0)
                return self.languages[distances.argmin()], 1 - distances.min() / (
                    self.size * len(profile_ranks)
                )

            for texts in iter_text_slices(arrays):
                yield [
                    pa.array(column)
                    for column in zip(*map(predict_language, texts.to_pylist()))
                ]

        return with_arrow_columns(
            documents,
            sanitized_text(),
            "lang_pred string, score double",
            predict_batches,
        )


def fit_language_profiles(documents: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build profiles of each language's ``size`` most frequent n-grams from all full texts labelled with a ``lang``."""
    letter_bitmap = _build_letter_bitmap()

    def count_ngrams_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_letter = np.unpackbits(letter_bitmap).view(np.bool_)
        for batch in iter_text_slices(batches, 4 << 20):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                ngrams, counts = _count_ngrams(" ".join(texts.to_pylist()), is_letter)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    labelled = documents.select(
        F.col("lang").cast("string").alias("lang"), sanitized_text().alias("text")
    ).dropna()
    ngram_counts = (
        labelled.mapInArrow(
            count_ngrams_by_language, "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    top_ngrams = ngram_counts.select("lang", "gram", rank.alias("rank")).where(
        F.col("rank") <= size
    )
    table = collect_bounded(
        top_ngrams, MAX_LANGUAGES * size, f"profile entries ({MAX_LANGUAGES} languages)"
    )

    languages, columns = np.unique(table["lang"].to_numpy(), return_inverse=True)
    ngrams, rows = np.unique(table["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), size, np.min_scalar_type(size))
    ranks[rows, columns] = table["rank"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), ngrams, ranks, size)


def _build_letter_bitmap() -> np.ndarray:
    """Build a bitmap with one bit per Unicode code point, set for letters."""
    return np.packbits(
        np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
    )


def _count_ngrams(text: str, is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted distinct n-grams and their counts. Each n-gram packs its code points into one integer."""
    padded, partial_counts = f" {text.lower()}  ", []
    for start in range(0, len(padded) - 2, WINDOW_SIZE):
        code_points = np.frombuffer(
            padded[start : start + WINDOW_SIZE + 2].encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        in_word = is_letter[code_points]
        code_points = np.where(in_word, code_points, ord(" "))
        bigrams = code_points[:-2] << _CHARACTER_BITS | code_points[1:-1]
        trigrams = bigrams << _CHARACTER_BITS | code_points[2:]
        middle_in_word = in_word[1:-1]
        ngrams = np.concatenate(
            [
                code_points[1:-1][middle_in_word],
                bigrams[in_word[:-2] | middle_in_word],
                trigrams[middle_in_word],
            ]
        )
        window_counts = pc.value_counts(pa.array(ngrams))
        partial_counts.append(
            (
                window_counts.field("values").to_numpy(),
                window_counts.field("counts").to_numpy(),
            )
        )
    ngrams, counts = (np.concatenate(column) for column in zip(*partial_counts))
    ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse, counts, len(ngrams)).astype(np.int64)
