"""Interleave sources to target weights with proportionate-fair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source's documents are shuffled with a seed and split into blocks. Block j (0-based) of a source with weight w is
released at slot floor(j / w) and is due before slot ceil((j + 1) / w). Earliest-deadline-first scheduling meets every
deadline, so after any number of slots each source is less than one block away from its target share.

When a source is exhausted, the weights are renormalised over the remaining sources, and their release times and
deadlines follow the new weights. Every block therefore gets a slot, and the bound holds to the end of the mix.

With weights expressed as integer slot counts per period, every source is exactly at its target share at the end of each
period. Periods are therefore independent, and repeat until a source is exhausted. A run of identical periods is a phase
(the ``stretch`` column). Tasks compute one period per phase, and blocks get their slots by joining to those schedules.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.relations import (
    broadcast_if_small,
    collect_bounded,
    struct_fields_except,
    with_random_keys,
)
from demandcast.session import choose_num_partitions, create_small_df
from demandcast.sources.folders import stage

MAX_SOURCES = 100_000

# Weights are rounded if they can't be expressed as integer slot counts in a period of at most this many slots.
WEIGHT_RESOLUTION = 100_000

MAX_PERIODS_PER_TASK = 64

# A source's offsets are computed in ranges of about this many rows, each in its own task.
ROWS_PER_RANGE = 2_000
MAX_RANGES = 1 << 16

SCHEDULE_COLUMNS = (
    "target_weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)

Weights = Mapping[str | None, float]


def schedule_sources(
    documents: DataFrame,
    weights: Weights | None = None,
    size: Column | None = None,
    block_size: int = 4,
    temperature: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add the scheduling columns that interleave documents by ``source``.

    The new columns are the source's ``target_weight``; the document's ``block`` and its ``release``, ``deadline`` and
    ``slot``; ``position``, the global sort key; and ``selected``, true for every document of a source with a positive
    weight. ``target_weight`` applies until a source is exhausted, after which the remaining sources' shares grow
    proportionally.

    Blocks, positions and shares are measured in documents, or in units of ``size``, such as tokens. With ``size``, a
    document has at least one unit, belongs to the block in which it starts, and may span its source's later blocks.
    Without ``weights``, a source's weight is its total units to the power 1 / ``temperature``. A source with no
    positive weight gets no slots and is not selected; the weight of a source without documents is redistributed.

    A null source is treated like any other, and a source's last block may be partial. Every row is counted, regardless
    of its text or a null or duplicate id, and deadline ties are broken by source name. Existing columns with the same
    names as the new ones are replaced, and empty input returns an empty DataFrame.
    """
    if (
        block_size < 1
        or temperature <= 0
        or not all(0 <= weight < math.inf for weight in (weights or {}).values())
    ):
        raise ValueError(
            "block_size and temperature must be positive, and weights finite and not negative"
        )
    spark = documents.sparkSession
    units = F.lit(1) if size is None else F.greatest(size.cast("long"), F.lit(1))
    name_col = F.col("source").cast("string").alias("name")
    document_col = F.struct("*").alias("document")
    sized_df = documents.select("doc_id", name_col, units.alias("units"), document_col)
    stats_df = sized_df.groupBy("name").agg(F.sum("units"), F.count("*"))
    names, totals, counts = (
        collect_bounded(stats_df, MAX_SOURCES, "sources")
        .sort_by("name")
        .to_pydict()
        .values()
    )

    default_weights = {
        name: total ** (1 / temperature) for name, total in zip(names, totals)
    }
    int_weights = to_integer_weights(
        [
            (default_weights if weights is None else weights).get(name, 0)
            for name in names
        ]
    )
    block_counts = [-(-total // block_size) for total in totals]
    phase_starts = _find_phase_starts(int_weights, block_counts)
    schedules_df = broadcast_if_small(
        stage(_build_phase_schedules(spark, phase_starts, int_weights, block_counts))
    )
    slot_offset = (F.col("period") - F.col("stretch")) * F.col("period_slots")

    sources_df = create_small_df(
        spark,
        zip(range(len(int_weights)), names, int_weights),
        "lane int, name string, part long",
    )
    records = with_random_keys(sized_df, seed).join(
        F.broadcast(sources_df), F.col("record.name").eqNullSafe(F.col("name"))
    )
    scheduled_df = (
        _with_start_offsets(records, max(counts, default=0))
        .withColumns(
            {
                "block": F.expr(f"start div {block_size}"),
                "part": F.nullif("part", F.lit(0)),
            }
        )
        .withColumns(
            {"period": F.expr("block div part"), "turn": F.col("block") % F.col("part")}
        )
        .withColumn("stretch", _binary_search_floor(phase_starts, F.col("period")))
        .join(schedules_df, ["stretch", "lane", "turn"], "left")
        .withColumns(
            {
                name: F.col(name) + slot_offset
                for name in ("release", "deadline", "slot")
            }
        )
        .withColumns(
            {
                "target_weight": F.coalesce(
                    F.col("part") / max(sum(int_weights), 1), F.lit(0.0)
                ),
                "position": F.col("slot") * block_size + F.col("start") % block_size,
                "selected": F.col("slot").isNotNull(),
            }
        )
    )
    return scheduled_df.select(
        *struct_fields_except(F.col("record.document"), documents, SCHEDULE_COLUMNS),
        *SCHEDULE_COLUMNS,
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights | None = None,
    size: Column | None = None,
    **settings,
) -> DataFrame:
    """Return the documents selected by :func:`schedule_sources`, in mix order and with only their original columns."""
    units = F.lit(1) if size is None else size
    wrapped_df = documents.select(
        "doc_id", "source", units.alias("units"), F.struct("*").alias("document")
    )
    scheduled_df = schedule_sources(wrapped_df, weights, F.col("units"), **settings)
    return scheduled_df.filter("selected").orderBy("position").select("document.*")


def with_stored_position(documents: DataFrame) -> DataFrame:
    """Add a consecutive, 0-based ``position`` that recovers the write order of a mix read back from Parquet.

    Spark reads files by size, not by name, so that order is otherwise lost. It is derived from each row's file path and
    row index, without shuffling the text. Input that isn't read directly from Parquet is staged first. Positions are
    unique, an existing ``position`` column is replaced, and empty input returns an empty DataFrame.
    """
    try:
        indexed_df = _with_file_positions(documents)
    except AnalysisException:
        indexed_df = _with_file_positions(stage(documents))
    # The window holds only one row per file. Part numbers can exceed their zero padding, so sort by name length first.
    file_offset = F.sum("count").over(Window.orderBy(F.length("file"), "file")) - F.col(
        "count"
    )
    offsets_df = stage(
        indexed_df.groupBy("file")
        .count()
        .select(F.xxhash64("file").alias("key"), file_offset.alias("offset"))
    )
    position = (F.col("offset") + F.col("index")).alias("position")
    joined_df = indexed_df.join(
        broadcast_if_small(offsets_df), F.xxhash64("file") == F.col("key")
    )
    return joined_df.select(
        *struct_fields_except(F.col("record"), documents, ["position"]), position
    )


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Convert weights to integer slot counts in the shortest period. A positive weight gets at least one slot."""
    total = sum(weights)
    if not total:
        return [0] * len(weights)
    shares = {
        weight / total: Fraction(weight / total).limit_denominator(WEIGHT_RESOLUTION)
        for weight in weights
    }
    period = WEIGHT_RESOLUTION
    if all(
        math.isclose(share, fraction, rel_tol=1e-12)
        for share, fraction in shares.items()
    ):
        period = min(
            period, math.lcm(*(fraction.denominator for fraction in shares.values()))
        )
    return [
        max(1, round(period * weight / total)) if weight else 0 for weight in weights
    ]


def earliest_deadline_first(
    parts: Sequence[int], blocks: Sequence[int] | None = None
) -> Iterator[tuple[int, int]]:
    """Yield the source index and that source's 0-based turn for each slot of one period.

    ``blocks`` is each source's block count in this period. It defaults to, and must not exceed, its weight in ``parts``.
    """
    blocks = parts if blocks is None else blocks
    turn_window = _make_turn_window_fn(parts, blocks)
    pending = [
        (*turn_window(source_idx, 0), source_idx, 0)
        for source_idx, count in enumerate(blocks)
        if count
    ]
    ready = []
    heapq.heapify(pending)
    for slot in range(sum(blocks)):
        while pending and pending[0][0] <= slot:
            heapq.heappush(ready, heapq.heappop(pending)[1:])
        _, source_idx, turn = heapq.heappop(ready)
        if turn + 1 < blocks[source_idx]:
            heapq.heappush(
                pending, (*turn_window(source_idx, turn + 1), source_idx, turn + 1)
            )
        yield source_idx, turn


def _make_turn_window_fn(
    parts: Sequence[int], blocks: Sequence[int]
) -> Callable[[int, int], tuple[int, int]]:
    """Return a function from (source index, turn) to (release, deadline) for a period with the given block counts."""
    sources = sorted(
        (count / weight, count, weight) for count, weight in zip(blocks, parts) if count
    )
    exhaustion_times, counts, weights = (
        [source[field] for source in sources] for field in range(3)
    )
    cum_blocks = [0, *accumulate(counts)]
    cum_weights = [0, *accumulate(weights)]

    def scaled_time(num_blocks: int, weight: int) -> int:
        """Return ``weight`` times the number of slots until a source of that weight has a share of ``num_blocks``."""
        num_exhausted = bisect_left(exhaustion_times, num_blocks / weight)
        return cum_blocks[num_exhausted] * weight + num_blocks * (
            cum_weights[-1] - cum_weights[num_exhausted]
        )

    def turn_window(source_idx: int, turn: int) -> tuple[int, int]:
        weight = parts[source_idx]
        return scaled_time(turn, weight) // weight, -(
            -scaled_time(turn + 1, weight) // weight
        )

    return turn_window


def _with_file_positions(documents: DataFrame) -> DataFrame:
    metadata = documents.metadataColumn("_metadata")
    file_path = metadata["file_path"].alias("file")
    row_index = metadata["row_index"].alias("index")
    return documents.select(F.struct("*").alias("record"), file_path, row_index)


def _find_phase_starts(parts: Sequence[int], blocks: Sequence[int]) -> list[int]:
    """Return the periods that start a phase: 0, and those where a source is first below its quota or first absent."""
    active_sources = [(count, weight) for count, weight in zip(blocks, parts) if weight]
    return sorted(
        {
            0,
            *(
                period
                for count, weight in active_sources
                for period in (count // weight, -(-count // weight))
            ),
        }
    )


def _binary_search_floor(starts: Sequence[int], value: Column) -> Column:
    """Binary search the ascending ``starts`` for the largest element that is at most ``value``."""
    starts_col = F.expr(f"array({', '.join(f'{start}L' for start in starts)})")
    steps = F.lit([1 << bit for bit in reversed(range(len(starts).bit_length()))])
    index = F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(starts_col, acc + step) <= value, acc + step
        ).otherwise(acc),
    )
    return F.get(starts_col, index)


def _build_phase_schedules(
    spark: SparkSession,
    stretches: Sequence[int],
    parts: Sequence[int],
    blocks: Sequence[int],
) -> DataFrame:
    """Build the schedule for the first period of each phase, with at most one row per block."""
    columns = ["stretch", "period_slots", "lane", "turn", "release", "deadline", "slot"]

    def compute_schedules(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for phase_start in (
            stretches[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            prior_blocks = [
                min(count, phase_start * weight) for count, weight in zip(blocks, parts)
            ]
            period_blocks = [
                min(count - prior, weight)
                for count, prior, weight in zip(blocks, prior_blocks, parts)
            ]
            first_slot, num_slots, turn_window = (
                sum(prior_blocks),
                sum(period_blocks),
                _make_turn_window_fn(parts, period_blocks),
            )
            rows = [
                (
                    phase_start,
                    num_slots,
                    *source_turn,
                    *(
                        first_slot + slot
                        for slot in (*turn_window(*source_turn), slot_idx)
                    ),
                )
                for slot_idx, source_turn in enumerate(
                    earliest_deadline_first(parts, period_blocks)
                )
            ]
            if rows:
                yield pa.record_batch(
                    [pa.array(column, pa.int64()) for column in zip(*rows)], columns
                )

    num_partitions = choose_num_partitions(
        spark, len(stretches), 1, MAX_PERIODS_PER_TASK
    )
    return spark.range(0, len(stretches), 1, num_partitions).mapInArrow(
        compute_schedules, ", ".join(f"{name} long" for name in columns)
    )


def _with_start_offsets(records: DataFrame, max_source_rows: int) -> DataFrame:
    """Add ``start``, the units preceding each record in its source's ``draw`` order, using per-range running sums."""
    range_bits = min(
        max(1, max_source_rows // ROWS_PER_RANGE), MAX_RANGES - 1
    ).bit_length()
    bucketed_df = records.withColumns(
        {"range": F.shiftright("draw", 64 - range_bits), "units": F.col("record.units")}
    )

    def sum_preceding_units(
        partition_cols: list[str], *order_cols: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("units").over(window) - F.col("units")

    totals_df = bucketed_df.groupBy("lane", "range").agg(F.sum("units").alias("units"))
    offsets_df = stage(
        totals_df.select(
            "lane", "range", sum_preceding_units(["lane"], "range").alias("offset")
        )
    )
    # Break ties by content hash, so rows with a duplicate id keep the same order when a task is retried.
    local_offset = sum_preceding_units(
        ["lane", "range"], "draw", F.xxhash64(F.col("record").cast("string"))
    )
    joined_df = bucketed_df.withColumn("within", local_offset).join(
        offsets_df, ["lane", "range"]
    )
    return joined_df.withColumn("start", F.col("offset") + F.col("within"))
