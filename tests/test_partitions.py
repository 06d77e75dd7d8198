"""Test that partition counts are chosen to keep all cores busy."""

from __future__ import annotations

from demandcast.session import choose_num_partitions


def test_partition_count_above_core_count_is_multiple_of_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        choose_num_partitions(spark, 100 * cores + 1, least=10, most=100) == 2 * cores
    )
    assert choose_num_partitions(spark, 300 * cores, least=10, most=100) == 3 * cores
    assert choose_num_partitions(spark, 5, least=10, most=100) == 2
