"""Test that the distributed schedule matches a sequential one and keeps each source within one block of its share."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandcast.llm import mixing, queries
from tests.llm.corpus import (
    Document,
    to_documents,
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
)


def _build_reference_order(integer_weights: list[int], num_slots: int) -> list[int]:
    weights = [Fraction(weight, sum(integer_weights)) for weight in integer_weights]
    scheduled_counts = Counter()
    order = []
    for slot in range(num_slots):
        released = [
            source_idx
            for source_idx, weight in enumerate(weights)
            if weight and math.floor(scheduled_counts[source_idx] / weight) <= slot
        ]
        order.append(
            min(
                released,
                key=lambda source_idx: math.ceil(
                    (scheduled_counts[source_idx] + 1) / weights[source_idx]
                ),
            )
        )
        scheduled_counts[order[-1]] += 1
    return order


def _max_deviation(order: list, weights: dict) -> float:
    scheduled_counts, max_deviation = Counter(), 0
    for num_slots, source in enumerate(order, 1):
        scheduled_counts[source] += 1
        max_deviation = max(
            max_deviation,
            *(
                abs(scheduled_counts[name] - num_slots * weight)
                for name, weight in weights.items()
            ),
        )
    return max_deviation


def _renormalised_shares(weights: dict, block_counts: dict) -> list[dict]:
    """Return each source's share after 0, 1, 2, ... slots, redistributing exhausted sources' shares by weight."""
    shares, active_sources = [], set(block_counts)
    for num_slots in range(sum(block_counts.values()) + 1):
        while True:
            free_slots = num_slots - sum(
                count
                for source, count in block_counts.items()
                if source not in active_sources
            )
            rate = free_slots / sum(
                Fraction(weights[source]) for source in active_sources
            )
            if not (
                exhausted := {
                    source
                    for source in active_sources
                    if rate * Fraction(weights[source]) > block_counts[source]
                }
            ):
                break
            active_sources -= exhausted
        shares.append(
            {
                source: min(count, rate * Fraction(weights[source]))
                for source, count in block_counts.items()
            }
        )
    return shares


def _max_renormalised_deviation(order: list, weights: dict) -> Fraction:
    shares = enumerate(_renormalised_shares(weights, Counter(order)))
    return max(
        abs(order[:num_slots].count(source) - share)
        for num_slots, targets in shares
        for source, share in targets.items()
    )


def _build_reference_schedule(weights: dict, block_counts: dict) -> list[tuple]:
    """Return the (source, block, release, deadline) of every slot, computed sequentially."""
    shares = _renormalised_shares(weights, block_counts)
    scheduled_counts = Counter()
    schedule = []

    def get_next_block(source) -> tuple:
        release = max(
            slot
            for slot, targets in enumerate(shares)
            if targets[source] <= scheduled_counts[source]
        )
        deadline = min(
            slot
            for slot, targets in enumerate(shares)
            if targets[source] >= scheduled_counts[source] + 1
        )
        return source, scheduled_counts[source], release, deadline

    for slot in range(sum(block_counts.values())):
        candidates = [
            get_next_block(source)
            for source in block_counts
            if scheduled_counts[source] < block_counts[source]
        ]
        schedule.append(
            min(
                (block for block in candidates if block[2] <= slot),
                key=lambda block: block[3],
            )
        )
        scheduled_counts[schedule[-1][0]] += 1
    return schedule


@given(
    st.lists(st.tuples(st.integers(1, 12), st.integers(1, 12)), min_size=1, max_size=6)
)
def test_period_with_exhausted_sources_deviates_by_less_than_one_block(sources):
    block_counts, integer_weights = zip(*map(sorted, sources))
    order = [
        source_idx
        for source_idx, _ in mixing.earliest_deadline_first(
            integer_weights, block_counts
        )
    ]
    assert Counter(order) == dict(enumerate(block_counts))
    assert _max_renormalised_deviation(order, dict(enumerate(integer_weights))) < 1


@given(st.lists(st.integers(0, 12), min_size=1, max_size=6).filter(any))
def test_period_repeats_and_deviates_by_less_than_one_block(integer_weights):
    order = [
        source_idx for source_idx, _ in mixing.earliest_deadline_first(integer_weights)
    ] * 2
    assert order == _build_reference_order(integer_weights, len(order))
    assert (
        _max_deviation(
            order,
            {
                source_idx: Fraction(weight, sum(integer_weights))
                for source_idx, weight in enumerate(integer_weights)
            },
        )
        < 1
    )


def test_weights_reduce_to_smallest_integer_ratio():
    assert mixing.to_integer_weights([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert mixing.to_integer_weights([1, 1e-9]) == [mixing.WEIGHT_RESOLUTION, 1]
    assert mixing.to_integer_weights([0, 0]) == [0, 0]


def test_schedule_matches_reference_before_and_after_sources_are_exhausted(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "ROWS_PER_RANGE", 50)
    source_sizes = {"books": 90, "spam": 10, "web": 400, None: 80}
    documents = [
        Document(n, "", source=name)
        for name, size in source_sizes.items()
        for n in range(size)
    ]
    documents += [*make_edge_case_documents(), *[Document(5, "hot")] * 200]
    weights = {"books": 3, "web": 5, None: 2, "absent": 7}
    scheduled_df = mixing.schedule_sources(
        make_documents_df(spark, documents), weights, block_size=3
    )
    rows = scheduled_df.select(*Document._fields, *mixing.SCHEDULE_COLUMNS).collect()
    assert sort_rows(row[:4] for row in rows) == sort_rows(documents)
    assert {row[4:] for row in rows if row.source == "spam" and row.block == 0} == {
        (0, 0, *[None] * 4, False)
    }

    selected_rows = sorted(
        (row for row in rows if row.source != "spam"), key=lambda row: row.position
    )
    assert len({row.position for row in selected_rows}) == len(selected_rows)
    assert all(row.release <= row.slot < row.deadline for row in selected_rows)
    order = [
        ["books", "web", None][source_idx]
        for source_idx in _build_reference_order([3, 5, 2], 600)
    ]
    exhaustion_slot = [slot for slot, source in enumerate(order) if source == "books"][
        30
    ]
    assert all(
        order[row.slot] == row.source
        for row in selected_rows
        if row.slot < exhaustion_slot
    )
    assert [
        row.position for row in selected_rows if row.slot < exhaustion_slot
    ] == list(range(3 * exhaustion_slot))

    counts = Counter(row.source for row in selected_rows)
    expected_schedule = _build_reference_schedule(
        weights, {name: math.ceil(counts[name] / 3) for name in ("books", "web", None)}
    )
    assert all(
        row.selected
        and expected_schedule[row.slot]
        == (row.source, row.block, row.release, row.deadline)
        for row in selected_rows
    )


@pytest.mark.parametrize("stray", ["stray", None])
def test_single_document_source_does_not_truncate_large_corpus(spark, stray):
    source_col = F.when(
        F.col("id") < 10_000, (F.col("id") % 20).cast("string")
    ).otherwise(stray)
    documents_df = spark.range(10_001).select(
        F.col("id").alias("doc_id"), source_col.alias("source")
    )
    mixed_ids = [row.doc_id for row in mixing.mix_sources(documents_df).collect()]
    assert len(mixed_ids) == 10_001
    assert set(mixed_ids) == set(range(10_001))


def test_mix_preserves_schema_and_returns_rows_in_schedule_order(spark):
    documents_df = make_documents_df(
        spark,
        [Document(n, "", source="big" if n >= 10 else "small") for n in range(50)],
    )
    mixed_df = mixing.mix_sources(documents_df, block_size=1)
    assert mixed_df.dtypes == documents_df.dtypes
    assert [row.source for row in mixed_df.collect()] == [
        "big",
        "big",
        "small",
    ] * 10 + ["big"] * 20


def test_shares_can_be_measured_in_tokens(spark):
    texts = {"long": "a b c d e f", "short": "a b", "void": None}
    documents_df = make_documents_df(
        spark,
        [
            Document(n, text, source=name)
            for name, text in texts.items()
            for n in range(60)
        ],
    )
    token_count = F.size(F.split("text", " "))
    mixed_df = mixing.mix_sources(
        documents_df, dict.fromkeys(texts, 1), token_count, block_size=6
    )
    period = ["long", *["short"] * 3, *["void"] * 6]
    assert [row.source for row in mixed_df.collect()] == period * 10 + period[
        :4
    ] * 10 + ["long"] * 40


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert to_documents(mixing.schedule_sources(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="weights"):
        mixing.schedule_sources(make_documents_df(spark, []), {"web": -1})


def test_query_keeps_each_source_within_one_block_of_target_share(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert all(row.selected for row in rows)
    slots, order = zip(*sorted({(row.slot, row.source) for row in rows}))
    assert slots == tuple(range(len(slots)))
    weights = {row.source: row.target_weight for row in rows}
    block_counts = Counter(order)
    exhaustion_slot = math.floor(
        min(block_counts[source] / weight for source, weight in weights.items())
    )
    assert _max_deviation(order[:exhaustion_slot], weights) < 1
    assert _max_renormalised_deviation(order, weights) < 1


def test_stored_position_recovers_write_order_regardless_of_file_read_order(
    spark, output
):
    skewed_df = spark.range(0, 600, numPartitions=12).selectExpr(
        "id AS doc_id", "sequence(0, id) AS payload"
    )
    skewed_df.write.parquet(output)
    stored_df = spark.read.parquet(output)
    assert [row.doc_id for row in stored_df.select("doc_id").collect()] != list(
        range(600)
    )
    rows = mixing.with_stored_position(stored_df).select("doc_id", "position").collect()
    assert sorted(map(tuple, rows)) == [(n, n) for n in range(600)]


@pytest.mark.parametrize(
    "documents", [make_edge_case_documents(), []], ids=["odd", "empty"]
)
def test_in_memory_rows_get_unique_positions(spark, documents):
    positioned_df = mixing.with_stored_position(make_documents_df(spark, documents))
    assert to_documents(positioned_df) == sort_rows(documents)
    assert sorted(
        row.position for row in positioned_df.select("position").collect()
    ) == list(range(len(documents)))
