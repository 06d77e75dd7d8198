"""Tests for versioned tables, input specs, text file readers and the JDBC source."""

from __future__ import annotations
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from demandcast.session import create_small_df
from demandcast.sources import folders
from demandcast.sources.database import JDBC_URL_SETTING, Database
from demandcast.sources.inputs import TEST_ROWS, ZONES, SchemaError, read_source
from demandcast.sources.table import BatchId, MissingTableError, Table
from demandcast.sources.text_files import read_numbered_lines


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_df(spark, rows, "part string, id int, n bigint")


@pytest.fixture
def table(spark, output):
    return Table(spark, output, "numbers", partition_by=F.col("part"))


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_interrupted_write_preserves_previous_version(table, frame, stop_before):
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(frame(("a", 1, 1)))
    stop_before("numbers")
    with pytest.raises(InterruptedError):
        table.replace(frame(("b", 2, 2)))
    assert _rows(table.read()) == [("a", 1, 1)]
    assert _rows(table.replace(frame(("b", 2, 2))).read()) == [("b", 2, 2)]
    (unused_dir,) = table.unused_folders(keep_versions=1)
    assert (
        unused_dir.endswith("=a")
        and Path(unused_dir).exists()
        and not table.unused_folders()
    )


def test_upsert_handles_special_null_and_empty_partition_values(table, frame):
    df = frame(("x/y: 100%", 1, 1), ("[a]*{b}", 2, 2), (None, 3, 3), ("", 4, 4))
    table.upsert(df, ["id"]).upsert(df.withColumn("n", -F.col("n")), ["id"])
    assert sorted(row.n for row in table.read().collect()) == [-4, -3, -2, -1]


def test_append_matches_columns_by_name_and_is_idempotent_per_batch(table, frame):
    for batch_id in (0, 1, 1, 0, 2, 3, 4):
        table.append(
            (
                frame(("a", batch_id, 9)).select("n", "id", "part")
                if batch_id
                else frame()
            ),
            BatchId("feed", batch_id),
        )
        assert table.version().number >= batch_id + 1
    assert _rows(table.read()) == [("a", batch_id, 9) for batch_id in (1, 2, 3, 4)]
    with pytest.raises(ValueError, match="columns"):
        table.append(frame().drop("n"))


def test_upsert_rewrites_only_changed_partitions(table, frame):
    table.upsert(frame(("a", 1, 1), ("b", 2, None), ("b", 3, 3)), ["id"])
    updates_df = frame(("a", 1, 1), ("b", 2, 20), ("c", 4, None))
    assert _rows(table.upsert(updates_df, ["id"]).read()) == [
        ("a", 1, 1),
        ("b", 2, 20),
        ("b", 3, 3),
        ("c", 4, None),
    ]
    assert table.partitions_changed_since(1) == ["b", "c"]
    assert table.upsert(updates_df, ["id"]).version().number == 2


def test_compaction_bounds_directory_count_and_preserves_rows(
    table, frame, stop_before
):
    rows = [("a" if batch_id % 10 else "b", batch_id, 1) for batch_id in range(50)]
    max_dir_count = 0
    for batch_id, row in enumerate(rows):
        table.append(frame(row), BatchId("feed", batch_id))
        if batch_id == 8:
            stop_before("numbers")
            with pytest.raises(InterruptedError):
                table.compact()
        else:
            max_dir_count = max(
                max_dir_count, len(table.compact().version().paths(["a"]))
            )
    assert max_dir_count <= 11
    assert _rows(table.append(frame(rows[-1]), BatchId("feed", 49)).read()) == sorted(
        rows, key=str
    )


def test_publish_text_does_not_overwrite_existing_file(spark, output):
    folders.publish_text(spark, f"{output}/note", "first é")
    with pytest.raises(FileExistsError):
        folders.publish_text(spark, f"{output}/note", "second")
    assert folders.read_text(spark, f"{output}/note") == "first é"


def test_staged_context_deletes_only_its_own_files(frame):
    persistent_df = folders.stage(frame(("a", 1, 1)))
    with folders.staged(persistent_df) as temp_df:
        temp_files = [Path(urlparse(uri).path) for uri in temp_df.inputFiles()]
        assert temp_files and _rows(temp_df) == [("a", 1, 1)]
    assert not any(map(Path.exists, temp_files))
    assert _rows(persistent_df) == [("a", 1, 1)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir_and_jdbc_url(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    stub_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert folders.make_temp_path(stub_session, "job").startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    with pytest.raises(RuntimeError, match=JDBC_URL_SETTING):
        Database.of_session(stub_session)


def test_read_source_accepts_dataframes_paths_tables_and_sql(
    spark, table, frame, output
):
    df = frame(("a", 1, 1))
    df.write.parquet(f"{output}/plain")
    df.createOrReplaceTempView("some_numbers")
    paths = f"{output}/plain", table.replace(df).path
    for source in (df, *paths, "table:some_numbers", "sql:TABLE some_numbers"):
        assert _rows(read_source(spark, source)) == [("a", 1, 1)]


def test_schema_check_reports_all_errors_and_widens_integers(spark):
    with pytest.raises(
        SchemaError, match="district is missing; zone_id is double, not bigint"
    ):
        ZONES.check(spark.sql("SELECT 1D AS zone_id, '' AS zone_name"))
    assert ZONES.check(spark.sql("SELECT 1 AS zone_id"), needed=["zone_id"]).dtypes == [
        ("zone_id", "bigint")
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "big file+50%.csv": [f"line {n}\r" if n % 7 else "" for n in range(3000)],
        "é.csv": ["a\rb", "c"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    expected = [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]
    assert sorted(
        row[:3] for row in read_numbered_lines(session, tmp_path).collect()
    ) == sorted(expected)


def test_database_str_and_repr_hide_credentials():
    # The URL and password are dummy test values.
    database = Database(
        "jdbc:example://host/db?password=hunter2", {"password": "hunter2"}
    )
    assert "hunter2" not in f"{database} {database!r}"
