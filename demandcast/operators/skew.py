"""Data skew mitigation: distribute the rows of hot keys across multiple tasks.

Aggregations don't need this, as Spark partially aggregates before the shuffle. Joins, windows and grouped Python UDFs
do, because they send all rows of a key to one task. These helpers only affect partitioning, never results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.literals import array_literal, quoted
from demandcast.sources.folders import stage

SALT_COL = "_key_part"

# Keys with fewer rows than this threshold are not worth splitting.
MIN_HOT_KEY_ROWS_SETTING = "spark.demandcast.leastHotKeyRows"
MIN_HOT_KEY_ROWS = 20_000


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of equal-sized slots to divide work into: four per shuffle task."""
    return 4 * max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys with more than one task slot's share of a table's rows. ``parts`` maps each key's hash to its salt count.

    There are fewer hot keys than :func:`get_task_slots`, so this object's size depends on the cluster, not the data.
    """

    columns: tuple[str, ...]
    parts: Mapping[int, int]

    @classmethod
    def find(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        weight: str | None = None,
        least: int = 0,
    ) -> HotKeys:
        """Detect hot keys by counting rows per key, or by summing the ``weight`` column if given.

        Keys with at most ``least`` rows are never hot; this threshold defaults to the session config.
        """
        spark = df.sparkSession
        slots = get_task_slots(spark)
        least = least or int(
            spark.conf.get(MIN_HOT_KEY_ROWS_SETTING, str(MIN_HOT_KEY_ROWS))
        )
        size_col = (F.sum(weight) if weight else F.count("*")).alias("size")
        key_sizes = df.groupBy(F.xxhash64(*columns)).agg(size_col)
        top_keys = (
            key_sizes.filter(F.col("size") > least)
            .orderBy(F.desc("size"))
            .limit(slots)
            .collect()
        )
        slot_size = (
            max(least, df.agg(size_col).first()["size"] / slots) if top_keys else least
        )
        return cls(
            tuple(columns),
            {
                key: math.ceil(size / slot_size)
                for key, size in top_keys
                if size > slot_size
            },
        )

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        hash_expr = f"xxhash64({', '.join(map(quoted, self.columns))})"
        return F.expr(
            f"{hash_expr} IN ({', '.join(f'{key}L' for key in self.parts)})"
            if self.parts
            else "false"
        )

    def split(self, df: DataFrame, unique: str) -> DataFrame:
        """Salt each row by hashing the high-cardinality ``unique`` column, which is deterministic across retries."""
        return df.withColumn(
            SALT_COL, F.pmod(F.xxhash64(unique), self._part_count()).cast("int")
        )

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return lookup_df.withColumn(
            SALT_COL, F.explode(F.sequence(F.lit(0), self._part_count() - 1))
        )

    def join(self, df: DataFrame, lookup_df: DataFrame, unique: str) -> DataFrame:
        """Left-join a lookup table with one row per key. The join keys must have the same types on both sides."""
        join_keys = list(self.columns)
        if not self.parts:
            return df.join(lookup_df, join_keys, "left")
        return (
            self.split(df, unique)
            .join(self.copy(lookup_df), [*join_keys, SALT_COL], "left")
            .drop(SALT_COL)
        )

    def _part_count(self) -> Column:
        salt_counts = F.map_from_arrays(
            array_literal(self.parts, "bigint"),
            array_literal(self.parts.values(), "int"),
        )
        return F.when(
            self.is_hot(), F.element_at(salt_counts, F.xxhash64(*self.columns))
        ).otherwise(1)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], unique: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting hot keys to spread their rows across tasks."""
    return HotKeys.find(df, on).join(df, lookup_df, unique)


def _split_into_bands(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    agg_exprs: Mapping[str, Column],
    bands: int,
) -> DataFrame:
    """Range-partition groups into bands, adding to each a subtotal row for earlier (side -1) and later (1) bands."""
    # Range boundaries are resampled on every evaluation, so materialise the bands before reusing them.
    banded_df = stage(
        df.repartitionByRange(bands, *group_by, *order_by).withColumn(
            "_band", F.spark_partition_id()
        )
    )
    band_totals = banded_df.groupBy(*group_by, "_band").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    for side, direction in ((-1, F.asc), (1, F.desc)):
        window = (
            Window.partitionBy(*group_by)
            .orderBy(direction("_band"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        subtotals = band_totals.withColumns(
            {name: expr.over(window) for name, expr in agg_exprs.items()}
        )
        banded_df = banded_df.unionByName(
            subtotals.withColumn("_side", F.lit(side)), allowMissingColumns=True
        )
    return banded_df


def add_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    hot_keys: HotKeys,
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add a running aggregate ``<value>_so_far`` and a whole-group aggregate ``<value>_in_all`` per value column.

    ``agg_func`` must be applicable to its own partial results, such as sum or max, and ``order_by`` must be unique
    within a group. Groups with hot keys are range-partitioned into bands that each include the other bands' subtotals,
    so that every band can be computed by a separate task.
    """
    agg_exprs = {name: agg_func(name) for name in value_cols}
    banded_df = df.withColumns({"_band": F.lit(-1), "_side": F.lit(0)})
    if hot_keys.parts:
        hot_df = _split_into_bands(
            banded_df.filter(hot_keys.is_hot()),
            group_by,
            order_by,
            agg_exprs,
            bands=sum(hot_keys.parts.values()),
        )
        banded_df = banded_df.filter(~hot_keys.is_hot()).unionByName(hot_df)
    window = Window.partitionBy(*group_by, "_band").orderBy("_side", *order_by)
    frames = {
        "so_far": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "in_all": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    results = {
        f"{name}_{scope}": agg_exprs[name].over(frame)
        for name in value_cols
        for scope, frame in frames.items()
    }
    return banded_df.withColumns(results).filter("_side = 0").drop("_band", "_side")
