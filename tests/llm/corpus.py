"""Synthetic test documents: random text in artificial languages, and edge-case rows."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.session import create_small_df

SYLLABLES = {
    "aa": "ka lo mi nu ta re shi po".split(),
    "bb": "brö zé wyx gud vé öch fjä".split(),
}

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "block bucket component computed count decoded document draw ids kept key lane lang_pred name node offset "
    "perplexity position record row score selected shard size slot toxic trusted values"
).split()


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "aa"
    source: str | None = "web"


@cache
def _build_vocabulary(lang: str) -> list[str]:
    rng = random.Random(lang)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=1 + min(rank // 8, 3)))
        for rank in range(1500)
    ]


def prose(seed: int, length: int = 80, lang: str = "aa") -> str:
    """Generate ``length`` Zipf-distributed words. Some words start a fixed bigram, so context aids prediction."""
    rng = random.Random(seed)
    vocabulary = _build_vocabulary(lang)
    ranks = rng.choices(
        range(len(vocabulary)),
        [1 / (rank + 2) for rank in range(len(vocabulary))],
        k=length,
    )
    words = [
        vocabulary[index]
        for rank in ranks
        for index in ([rank, rank + 20] if 10 <= rank < 20 else [rank])
    ]
    return " ".join(words[:length])


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls in every column, empty and very long texts, duplicates and an ID with two texts."""
    return [
        Document(-1, None),
        Document(-2, ""),
        Document(-3, " \t\n\v\f\r "),
        Document(-4, prose(-4, 60_000)),
        Document(-5, "k" * 200_000),
        Document(-6, "12 ... 34 \x00 \U0001f695"),
        Document(-7, prose(1007), None, None),
        Document(None, prose(1008)),
        *[Document(-9, prose(1009))] * 3,
        Document(-10, prose(1010)),
        Document(-10, prose(1011)),
        Document(2**62, "Ka LO É é x"),
        Document(None, None, None, None),
    ]


def make_documents_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Create a two-partition DataFrame of documents, with extra columns whose names or types could break operators."""
    df = create_small_df(
        spark, documents, "doc_id long, text string, lang string, source string"
    ).coalesce(2)
    extra_cols = {name: F.lit(name) for name in CONFLICTING_COLUMNS} | {
        "a.map": F.create_map(F.lit("id"), F.col("doc_id"))
    }
    return df.select("*", *[value.alias(name) for name, value in extra_cols.items()])


def to_documents(df: DataFrame) -> list[Document]:
    """Collect a DataFrame as documents in a deterministic order."""
    return sort_rows(Document(*row) for row in df.select(*Document._fields).collect())


def sort_rows(rows: Iterable) -> list:
    """Sort rows by all fields, with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def is_held_out(doc_id: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == 1
