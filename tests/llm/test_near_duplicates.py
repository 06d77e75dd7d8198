"""Test that near-duplicate components match an all-pairs comparison, however groups are split into blocks."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from demandcast.llm import group_links, queries, relations
from demandcast.llm.components import find_connected_components
from demandcast.llm.group_links import (
    PackedSets,
    find_exact_links,
    build_unresolved_tiles,
)
from demandcast.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
    is_similar,
    passes_estimate,
)
from demandcast.session import create_small_df
from demandcast.sources.folders import stage
from tests.llm.corpus import (
    Document,
    to_documents,
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    prose,
    split_words,
)


def _make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def _make_templated_page(page_id: int, num_unique_words: int) -> str:
    return f"{_make_numbered_words('template', 0, 200)} {_make_numbered_words(f'page{page_id}x', 0, num_unique_words)}"


def _make_texts() -> list[str]:
    rng = random.Random(0)
    base_words = prose(1, 300).split()

    def make_edited_copy(num_edits: int) -> str:
        positions = rng.sample(range(len(base_words)), num_edits)
        return " ".join(
            f"edit{rng.random()}" if position in positions else word
            for position, word in enumerate(base_words)
        )

    return [
        # Near duplicates on either side of both thresholds, and exact duplicates up to case and whitespace.
        *(make_edited_copy(num_edits) for num_edits in range(1, 9) for _ in range(10)),
        *[prose(2), prose(2).upper(), prose(2).replace(" ", " \n")] * 30,
        # A transitive chain whose first and last texts share no shingles.
        *(
            _make_numbered_words("chain", start, start + 200)
            for start in range(0, 260, 13)
        ),
        # Boundary cases: a Jaccard similarity of 17/20 is exactly 0.85, and 33/39 is just below it.
        *(_make_numbered_words("tie", 0, end) for end in (21, 24)),
        *(_make_numbered_words("miss", 0, end) for end in (37, 43)),
        # A shared passage that makes up a varying fraction of otherwise unrelated texts.
        *(
            f"{_make_numbered_words('passage', 0, 60)} {prose(100 + n, 1 + n)}"
            for n in range(40)
        ),
        # A template longer than a sketch, with suffix lengths around both thresholds and some near-duplicate pairs.
        *(_make_templated_page(n, 4 + 2 * n) for n in range(45)),
        *(_make_templated_page(n, 5 + 2 * n) for n in range(20, 45, 6)),
        *(
            "a b",
            "A  B",
            "b a",
            "a b c",
            "a",
            "a a a a a",
            "a a a a a a a",
            "a a a a",
            "é",
            "É",
        ),
    ]


def _make_documents() -> list[Document]:
    texts = _make_texts()
    random.Random(1).shuffle(texts)
    edge_case_duplicates = [
        Document(5000, prose(-4, 60_000) + " more"),
        Document(5001, prose(1008)),
        Document(5002, ""),
    ]
    return [
        *(Document(*fields) for fields in enumerate(texts)),
        *make_edge_case_documents(),
        *edge_case_duplicates,
    ]


def _shingles(text: str | None) -> set:
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def _find_connected_components(documents: list, threshold: str) -> list[list]:
    shingle_sets, labels = [_shingles(doc.text) for doc in documents], list(
        range(len(documents))
    )
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return [
        [doc for doc, doc_label in zip(documents, labels) if doc_label == label]
        for label in set(labels)
    ]


def _label_components(documents: list, threshold: str) -> list[tuple]:
    rows = []
    for members in _find_connected_components(documents, threshold):
        min_doc_id = min(
            (doc.doc_id for doc in members if doc.doc_id is not None), default=None
        )
        rows += [
            (doc.doc_id, len(_shingles(doc.text)), min_doc_id, doc.doc_id == min_doc_id)
            for doc in members
        ]
    return sort_rows(rows)


def test_components_match_brute_force_when_groups_are_split(spark):
    components_df = find_near_duplicates(
        make_documents_df(spark, _make_documents()),
        SimilaritySettings(0.85, block_sets=9),
    )
    assert sort_rows(map(tuple, components_df.collect())) == _label_components(
        _make_documents(), "0.85"
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark, monkeypatch):
    monkeypatch.setattr(relations, "MOST_BROADCAST_ROWS", 0)
    documents_df = make_documents_df(spark, _make_documents())
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert to_documents(deduplicated_df) == sort_rows(
        sort_rows(members)[0]
        for members in _find_connected_components(_make_documents(), "0.8")
    )


@pytest.fixture
def sent(monkeypatch) -> list[int]:
    """Record the number of sets that each pass sends to its tiles."""
    original, counts = group_links._roots_in_tiles, []

    def spy(tiled_df, *args):
        counts.append(tiled_df.count())
        return original(tiled_df, *args)

    monkeypatch.setattr(group_links, "_roots_in_tiles", spy)
    return counts


def test_large_groups_just_below_threshold_scale_linearly(spark, sent):
    # The two variants share 196 of their 214 shingles, a Jaccard similarity of 0.845.
    documents = [
        Document(doc_id, f"{_make_templated_page(doc_id % 2, 17)} copy{doc_id}")
        for doc_id in range(3000)
    ]
    rows = find_near_duplicates(
        make_documents_df(spark, documents), SimilaritySettings(0.85, block_sets=40)
    ).collect()
    assert {row.doc_id: row.component_id for row in rows} == {
        doc.doc_id: doc.doc_id % 2 for doc in documents
    }
    assert sum(sent) < 5 * len(documents)


def test_finds_single_link_between_two_of_three_large_clusters(spark):
    sets = {
        node: [*range(196), *range(1000 * (1 + node % 3), 1000 * (1 + node % 3) + 18)]
        for node in range(300)
    }
    for bridge_node in (298, 299):
        sets[bridge_node] += range(9000, 9010)
    rows = [
        (0, node, len(values), 100 - node // 298, 1.0 - node // 298, values)
        for node, values in sets.items()
    ]
    schema = "group long, node long, size long, margin long, typicality double, values array<long>"
    sets_df = create_small_df(spark, rows, schema)
    members_df = stage(sets_df.drop("values"))
    values_df = stage(sets_df.select("node", "values"))
    links_df = find_exact_links(
        members_df,
        values_df,
        partial(is_similar, ratio=Fraction(17, 20)),
        Fraction(17, 37),
        stage,
        10,
    )
    component_rows = find_connected_components(links_df, stage).collect()
    assert {row.node: row.root for row in component_rows} == {
        node: min(node % 3, 1) for node in sets
    }


def test_pages_sharing_a_template_scale_linearly(spark, sent):
    suffix_lengths = [10 + doc_id % 50 for doc_id in range(2000)]
    pages_df = make_documents_df(
        spark,
        [
            Document(doc_id, _make_templated_page(doc_id, length))
            for doc_id, length in enumerate(suffix_lengths)
        ],
    )
    rows = find_near_duplicates(
        pages_df, SimilaritySettings(0.85, block_sets=40)
    ).collect()
    # The template has 196 shingles, so two pages are linked if their suffixes total at most 34 words.
    expected = {
        doc_id: 0 if length + min(suffix_lengths) <= 34 else doc_id
        for doc_id, length in enumerate(suffix_lengths)
    }
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert sum(sent) < 10 * len(suffix_lengths)


def test_pairs_share_a_tile_unless_both_settled_or_pruned_by_margin(spark):
    rng = random.Random(0)
    sizes = (1, 200_000, 10**7)
    rows = [
        (n % 2, n, rng.random() < 0.5, rng.choice(sizes), rng.randint(-12, 6), 2)
        for n in range(200)
    ]
    members_df = create_small_df(
        spark,
        rows,
        "group long, node long, is_settled boolean, size long, margin long, blocks long",
    )
    tiles_by_node = defaultdict(set)
    for row in build_unresolved_tiles(members_df, 5, stage).collect():
        tiles_by_node[row.node].add((row.group, row.tile))
    members = members_df.collect()
    assert not any(
        tiles_by_node[member.node] for member in members if member.margin < -6
    )
    for a, b in combinations(members, 2):
        if (
            a.group == b.group
            and not (a.is_settled and b.is_settled)
            and a.margin + b.margin >= 0
        ):
            assert tiles_by_node[a.node] & tiles_by_node[b.node]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@given(
    st.lists(st.sets(st.integers(-12, 12), min_size=1), min_size=2, max_size=5),
    st.integers(1, 8),
)
def test_estimate_uses_bottom_k_values_of_union(sets, min_hits):
    sketches = PackedSets.of(pa.array([sorted(values)[:8] for values in sets]))
    other_indices = np.arange(1, len(sets))
    actual = passes_estimate(
        sketches, 0, other_indices, sketches.overlaps()[0, other_indices], 8, min_hits
    )
    for other, passes in zip(sets[1:], actual):
        union_sketch = sorted(sets[0] | other)[:8]
        assert passes == (
            Fraction(len(sets[0] & other & set(union_sketch)), len(union_sketch))
            >= Fraction(min_hits, 8)
        )


def test_rejects_threshold_too_low_for_sketches():
    with pytest.raises(ValueError, match="threshold"):
        SimilaritySettings(0.05)


def test_path_and_star_graphs_are_rooted_at_minimum_node(spark):
    path = random.Random(0).sample(range(100, 160), 60)
    links = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 900)), (7, 7)]
    rows = find_connected_components(
        create_small_df(spark, links, "node long, root long"), stage
    ).collect()
    assert Counter(row.root for row in rows) == {100: 60, 500: 401}


def test_query_matches_brute_force(spark, sample_dir):
    documents = list(pd.read_parquet(f"{sample_dir}/documents.parquet").itertuples())
    components_df = queries.near_duplicate_components(spark, sample_dir)
    assert sort_rows(map(tuple, components_df.collect())) == _label_components(
        documents, "0.85"
    )
