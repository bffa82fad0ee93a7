from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from ordermill.datasets import INTEGER, TEXT, build_schema
from ordermill.storage.scratch import ScratchSpace, get_checkpoint_folder
from ordermill.storage.table import Partitioning, Table
from tests.support import crash_before_commit, create_df, rows

SCHEMA = build_schema(key=INTEGER, value=TEXT)


@pytest.fixture
def table(spark, folder):
    table = Table(folder / "table", SCHEMA, Partitioning("parity", col("key") % 2))
    table.append(create_df(spark, SCHEMA, [(1, "a"), (2, "b"), (3, "c")]))
    return table


def test_unwritten_table_returns_empty_df_with_schema(folder):
    empty_df = Table(folder / "none", SCHEMA).read()
    assert empty_df.schema == SCHEMA and empty_df.isEmpty()


def test_replace_can_empty_a_partition(spark, table):
    table.replace(
        create_df(spark, "key long", [(2,), (3,)]), create_df(spark, SCHEMA, [(3, "d")])
    )
    assert rows(table.read()) == [(1, "a"), (3, "d")]
    assert table.partitions() == {"1"}


def test_crash_before_commit_preserves_previous_version(spark, table):
    rows_before = rows(table.read())
    with crash_before_commit("table"):
        table.overwrite(create_df(spark, SCHEMA, [(9, "z")]))
    assert rows(table.read()) == rows_before


def test_retried_step_replaces_previous_attempt(spark, table):
    for value in ("first attempt", "second attempt"):
        assert table.at_step(2).read().count() == 3
        table.at_step(2).append(create_df(spark, SCHEMA, [(4, value)]))
    assert rows(table.read_since(2)) == [(4, "second attempt")]
    assert table.read().count() == 4
    with pytest.raises(ValueError, match="already past step 1"):
        table.at_step(1).append(create_df(spark, SCHEMA, []))


def test_compaction_of_small_appends_preserves_rows_and_versions(spark, folder):
    table = Table(folder, SCHEMA, compact_every=3)
    for step in (1, 2, 3, 3):
        appended_df = table.at_step(step).append(
            create_df(spark, SCHEMA, [(step, "a")])
        )
        assert rows(appended_df, "key") == [(step,)]
    assert rows(table.read(), "key") == [(1,), (2,), (3,)]
    assert (table.version, len(table.read().inputFiles())) == (3, 1)


def test_folder_lists_names_with_special_characters(folder):
    parent = folder / "a b,c"
    for name in ("x,y", "{z}", "_hidden"):
        (parent / name).create()
    assert parent.names() == ["x,y", "{z}"]
    assert (parent / "x,y").names() == (parent / "absent").names() == []


def test_replaced_folders_are_listed_as_unused_but_not_deleted(spark, table):
    assert table.unused_folders() == []
    table.overwrite(create_df(spark, SCHEMA, [(9, "z")]))
    (unused_path,) = table.unused_folders()
    assert spark.read.parquet(unused_path).count() == 3


def test_published_files_are_not_overwritten(folder):
    folder.publish_text("marker", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("marker", "second")
    assert folder.read_text("marker") == "first"


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    other_df = ScratchSpace(spark).keep(spark.range(1))
    with ScratchSpace(spark) as scratch:
        scratch_file = Path(urlparse(scratch.keep(spark.range(1)).inputFiles()[0]).path)
        assert scratch_file.is_relative_to(get_checkpoint_folder(spark).absolute_path)
    assert not scratch_file.exists()
    assert other_df.count() == 1


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
