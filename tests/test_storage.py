from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql.types import StructType

from hearthline.execution import get_checkpoint_dir
from hearthline.key_list import KeyList
from hearthline.sources.keyed_table import KeyedTable
from hearthline.sources.snapshot_table import SnapshotTable
from hearthline.sources.versions import VersionedFolder
from tests.support.frames import make_df, to_sorted_tuples


@pytest.fixture
def schema(spark) -> StructType:
    return StructType.fromDDL("id INT, made INT, value STRING")


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.current()
    with folder.publish(run="first"):
        pass
    with pytest.raises(RuntimeError), folder.publish(run="second") as staged_version:
        spark.range(1).write.parquet(staged_version.table("rows"))
        raise RuntimeError
    assert folder.notes(folder.current()) == {"run": "first"}
    with folder.publish(run="third"):
        pass
    assert [folder.notes(version)["run"] for version in folder.newest_first()] == [
        "third",
        "first",
    ]


def test_keyed_table_keeps_latest_row_after_compaction(spark, tmp_path, schema):
    table = KeyedTable(
        spark, str(tmp_path), schema, ["id"], newest_by=["made"], max_live_versions=2
    )
    assert table.read().isEmpty()
    for rows in (
        [(1, 5, "a"), (2, 5, "b")],
        [(1, 4, "stale"), (3, 1, "c")],
        [(2, 6, "new")],
        [(2, 5, "stale")],
    ):
        table.upsert(make_df(spark, rows, schema))
    assert to_sorted_tuples(table.read()) == [(1, 5, "a"), (2, 6, "new"), (3, 1, "c")]
    assert to_sorted_tuples(table.read(before=2)) == [
        (1, 5, "a"),
        (2, 5, "b"),
        (3, 1, "c"),
    ]
    assert to_sorted_tuples(
        table.read(matching=KeyList(make_df(spark, [(3,)], "id INT"), "id"))
    ) == [(3, 1, "c")]
    assert table.history().count() == 4


def test_upsert_replaces_all_rows_for_key(spark, tmp_path, schema):
    table = KeyedTable(spark, str(tmp_path), schema, ["id"])
    table.upsert(
        make_df(spark, [(1, 0, "a"), (1, 0, "b"), (2, 0, "c"), (2, 0, "d")], schema)
    )
    table.upsert(make_df(spark, [(1, 0, "e")], schema))
    assert [row[2] for row in to_sorted_tuples(table.read())] == ["e", "c", "d"]


def test_rewriting_existing_version_is_noop(spark, tmp_path, schema):
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), schema, ["id"])
    snapshot_table = SnapshotTable(spark, str(tmp_path / "snapshot"), schema)
    for value in ("first", "again"):
        keyed_table.upsert(make_df(spark, [(1, 0, value)], schema), version=3)
        snapshot_table.replace(make_df(spark, [(1, 0, value)], schema), version=3)
    assert (
        to_sorted_tuples(keyed_table.read())
        == to_sorted_tuples(snapshot_table.read())
        == [(1, 0, "first")]
    )
    assert snapshot_table.read(before=3).isEmpty()


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(make_mock_session("yarn", "hdfs://shared/work/"))
        == "hdfs://shared/work"
    )
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(make_mock_session(master, None))


def test_local_session_gets_default_checkpoint_dir():
    session = make_mock_session("local[2]", None)
    checkpoint_dir = get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
