"""Test that encoding and decoding match the SentencePiece library."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import pandas as pd
import pytest
import sentencepiece

from demandcast.llm import pieces, queries
from demandcast.llm.piece_model import PieceModel
from demandcast.session import create_small_df
from tests.llm.corpus import (
    Document,
    to_documents,
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
)

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"]) / queries.PIECE_MODEL_FILE


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=str(MODEL_PATH))


@pytest.fixture(scope="module")
def model():
    return queries.load_default_piece_model()


def _make_adversarial_texts(processor) -> list[str]:
    """Generate texts likely to expose incorrect merges: concatenated pieces, runs with tied scores, unknown characters."""
    rng = random.Random(1)
    vocabulary = [processor.id_to_piece(piece_id) for piece_id in range(len(processor))]
    alphabets = [
        " ▁a",
        "ab",
        "=-*_ ",
        "the in\n",
        "\r\n;) ",
        "\U0010ffff\U0001f600�é́中文 ",
        "01.,",
    ]
    return [
        *vocabulary[::7],
        *("".join(rng.choices(vocabulary, k=12)) for _ in range(1500)),
        *(
            "".join(rng.choices(vocabulary[259:1500], k=12)).replace("▁", "")
            for _ in range(1000)
        ),
        *(
            "".join(rng.choices(alphabet, k=rng.randrange(60)))
            for alphabet in alphabets
            for _ in range(150)
        ),
        *(
            f"{affix}{char * length}{affix}"
            for char in " a.\t"
            for affix in ("", "t")
            for length in range(70)
        ),
    ]


def test_ids_and_decoded_texts_match_sentencepiece(spark, library, model):
    documents = [
        *make_edge_case_documents(),
        *(Document(*fields) for fields in enumerate(_make_adversarial_texts(library))),
    ]
    decoded_df = pieces.decode(
        pieces.encode(make_documents_df(spark, documents), model), model
    )
    rows = decoded_df.select("doc_id", "text", "ids", "decoded").collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(doc[:2] for doc in documents)
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_eos=True), repr(row.text)
        assert row.decoded == library.decode(row.ids), repr(row.text)
    assert sorted(decoded_df.columns) == sorted(make_documents_df(spark, []).columns)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library, model):
    rng = random.Random(2)
    candidate_ids = [
        0,
        1,
        2,
        35,
        264,
        259,
        28705,
        229,
        153,
        132,
        198,
        172,
        243,
        162,
        240,
        163,
        131,
        258,
        70,
    ]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(3000)]
    invalid_sequences = [None, [None, 264], [-1], [32000]]
    rows = pieces.decode(
        create_small_df(
            spark, [(ids,) for ids in sequences + invalid_sequences], "ids array<int>"
        ),
        model,
    ).collect()
    assert [row.decoded for row in rows] == [
        library.decode(ids) or "" for ids in [*sequences, [], [0, 264], [0], [0]]
    ]


def test_eos_token_is_optional_and_other_columns_are_preserved(spark, library, model):
    documents = [Document(1, "Hello world"), Document(2, None)]
    encoded_df = pieces.encode(
        make_documents_df(spark, documents), model, add_end=False
    )
    assert [(row.ids, row.record, row["a.map"]) for row in encoded_df.collect()] == [
        (library.encode("Hello world"), "record", {"id": 1}),
        ([], "record", {"id": 2}),
    ]
    assert (
        to_documents(
            pieces.decode(pieces.encode(make_documents_df(spark, []), model), model)
        )
        == []
    )


def test_rejects_non_bpe_model(tmp_path):
    (tmp_path / "blank.model").write_bytes(b"")
    with pytest.raises(ValueError, match="merge-type"):
        PieceModel.load(tmp_path / "blank.model")


def test_query_digests_match_sentencepiece(spark, library, sample_dir):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text, add_eos=True)
        payloads = " ".join(map(str, ids)), library.decode(ids)
        return len(ids), *(
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        )

    documents_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet")
    actual = {
        row.doc_id: row[1:]
        for row in queries.piece_round_trip(spark, sample_dir).collect()
    }
    assert actual == dict(
        zip(documents_pdf.doc_id, map(compute_digests, documents_pdf.text))
    )
