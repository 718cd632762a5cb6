from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, lit, raise_error, rand, when

from casewire.storage.journal import Journal, UpsertTable
from casewire.storage.tables import DatePartitionedTable, ParquetTable
from casewire.workspace.scratch import materialize, new_scratch_folder, scratch_scope
from casewire.workspace.task_files import TaskFolder
from tests.support import SimulatedCrash, make_df, rows

KEY_VALUE_SCHEMA = "key int, value string"


def with_failing_row(df):
    return df.withColumn("value", when(col("key") == 2, raise_error(lit("stopped"))))


@pytest.mark.parametrize("change", [Journal.append, Journal.replace])
def test_failed_write_leaves_journal_unchanged(spark, tmp_path, change):
    journal = Journal(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    journal.append(make_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]))
    with pytest.raises(Exception, match="stopped"):
        change(journal, with_failing_row(journal.read().repartition(2)))
    assert rows(journal.read()) == [(1, "a"), (2, "b")]


def test_failed_overwrite_preserves_existing_partition(spark, tmp_path):
    day = date(2021, 3, 4)
    table = DatePartitionedTable(
        spark, str(tmp_path), f"{KEY_VALUE_SCHEMA}, report_date date"
    )
    df = materialize(
        make_df(spark, f"{KEY_VALUE_SCHEMA}, report_date date", [(2, "b", day)])
    )
    table.replace_day(day, df)
    with pytest.raises(Exception, match="stopped"):
        table.replace_day(day, with_failing_row(df))
    assert rows(table.read()) == [(2, "b", day)]


def test_orphaned_task_output_does_not_duplicate_rows(spark, tmp_path):
    df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    df.write.parquet(str(tmp_path / "_temporary/0/task_202103050555_0001_m_000000"))
    table = ParquetTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append_missing(df, ["key"])
    assert rows(table.read()) == [(1, "a")]


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    journal.append(make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    writer = make_df(spark, KEY_VALUE_SCHEMA, [(9, "half")]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(str(tmp_path / "0000000001-0000000001"))
    assert rows(journal.read()) == [(1, "a")] and journal.superseded() == []
    journal.append(make_df(spark, KEY_VALUE_SCHEMA, [(2, "b")]))
    assert rows(journal.read()) == [(1, "a"), (2, "b")]


def test_replace_supersedes_earlier_batches_without_deleting_them(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    journal.append(make_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]))
    journal.replace(journal.read().where("key = 2"))
    [superseded] = journal.superseded()
    assert rows(journal.read()) == [(2, "b")]
    assert spark.read.parquet(superseded).count() == 2


def test_upserts_deletes_and_replays_survive_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fan_in=2)
    expected = {}
    batches = [
        {1: "a", 2: "b"},
        {1: None},
        {2: "gone", 3: "c"},
        {},
        {2: "back"},
        {3: "gone"},
    ]
    for batch_id, changes in enumerate(batches):
        for _ in range(2):
            is_deleted = col("value").eqNullSafe("gone")
            table.upsert(
                make_df(spark, KEY_VALUE_SCHEMA, list(changes.items())),
                batch_id,
                is_deleted,
            )
            assert dict(rows(table.read(before=batch_id))) == expected
        expected = {
            key: value for key, value in (expected | changes).items() if value != "gone"
        }
        assert dict(rows(table.read())) == expected
    folders = {Path(file).parent.name for file in table.journal.read().inputFiles()}
    assert {tuple(map(int, name.split("-"))) for name in folders} == {
        (0, 3),
        (4, 4),
        (5, 5),
    }


def test_upsert_rejects_stale_batch_id_after_checkpoint_loss(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    table.upsert(df, 0)
    table.upsert(df, 1)
    with pytest.raises(ValueError, match="checkpoint"):
        table.upsert(df, 0)


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    stored = materialize(spark.range(3).withColumn("noise", rand()))
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in stored.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = materialize(outer_df).inputFiles()
    assert files and not any(Path(urlsplit(file).path).exists() for file in files)
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(cluster_session, "stage")


def test_failed_task_leaves_no_visible_file(tmp_path):
    with pytest.raises(SimulatedCrash), TaskFolder(f"file:{tmp_path}").create(
        "a/half.csv"
    ) as out:
        out.write(b"half")
        raise SimulatedCrash
    assert not list(Path(tmp_path, "a").glob("[!.]*"))
