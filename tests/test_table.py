"""Tests for transactional tables: upserts, retries, partial failures and compaction."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from faultlens.sinks import table as table_module
from faultlens.sinks.table import Table, TableSpec
from faultlens.sources.files import Folder
from tests.rows import values

SPEC = TableSpec("id bigint, value string, day int", key=("id",), partition_by=("day",))


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return SPEC.at(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from an id-to-value mapping, with ``day = id // 10``."""
    return lambda by_id: spark.createDataFrame(
        [(key, text, key // 10) for key, text in by_id.items()], SPEC.schema
    )


def content(df) -> dict[int, str]:
    pairs = values(df, "id", "value")
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def test_new_table_is_empty_with_expected_columns(table):
    assert not table.labels()
    assert (table.read().columns, table.read().count()) == (["id", "value", "day"], 0)


def test_append_upserts_by_key_and_is_idempotent_per_label(
    spark, tmp_path, table, rows
):
    assert table.append(rows({1: "a", 2: "a", 11: "a"}), "first")
    assert table.append(rows({1: "b", 3: "b"}), "second.batch")
    reopened = SPEC.at(spark, str(tmp_path))
    assert not reopened.append(rows({1: "again"}), "first")

    assert content(reopened.read()) == {1: "b", 2: "a", 3: "b", 11: "a"}
    assert content(reopened.batch("second.batch")) == {1: "b", 3: "b"}
    assert content(reopened.before("second.batch")) == {1: "a"}


def test_replace_overwrites_only_written_partitions(table, rows):
    table.append(rows({1: "a", 2: "a", 11: "a"}))
    table.replace(rows({3: "b"}))
    assert content(table.read()) == {3: "b", 11: "a"}


def test_failed_batch_is_not_visible_and_can_be_retried(table, rows):
    failing_expr = F.when(F.col("id") == 2, F.raise_error("lost executor")).otherwise(
        F.col("value")
    )
    with pytest.raises(PySparkException, match="lost executor"):
        table.append(rows({1: "a", 2: "a"}).withColumn("value", failing_expr), "batch")
    assert content(table.read()) == {}
    assert table.append(rows({1: "b"}), "batch")
    assert content(table.read()) == {1: "b"}


def test_uncommitted_files_are_not_visible(table, rows, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped")

    table.append(rows({1: "a"}))
    table.append(rows({2: "a"}))
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "write_text", fail_commit)
        for write in (lambda: table.append(rows({1: "lost"})), table.compact):
            with pytest.raises(OSError):
                write()
    assert content(table.read()) == {1: "a", 2: "a"}

    table.compact()
    table.append(rows({3: "b"}))
    assert content(table.history()) == {1: "a", 2: "a", 3: "b"}


def test_compaction_preserves_rows_in_one_folder_per_partition(table, rows):
    for text in "abc":
        table.append(rows({1: text, 11: text} if text != "c" else {21: text}))
    snapshot_df = table.read()
    table.compact()
    table.append(rows({1: "d"}))
    table.compact()

    assert content(table.history()) == {1: "d", 11: "b", 21: "c"}
    assert content(snapshot_df) == {1: "b", 11: "b", 21: "c"}
    assert len(table.live_folders()) == 3
    assert len(table.superseded_folders()) == 6
    assert all(Path(folder).is_dir() for folder in table.superseded_folders())


def test_compaction_preserves_concurrent_append(spark, tmp_path, table, rows):
    def append_during_compaction(history_df):
        table.append(rows({1: "during"}))
        return history_df

    table.append(rows({1: "before", 2: "before"}))
    SPEC.at(spark, str(tmp_path)).compact(append_during_compaction)
    table.append(rows({3: "after"}))
    assert content(table.read()) == {1: "during", 2: "before", 3: "after"}


def test_auto_compaction_limits_live_folder_count(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(table_module, "_BATCHES_PER_COMPACTION", 2)
    table = replace(SPEC, self_compacting=True).at(spark, str(tmp_path))
    for batch_no in range(5):
        table.append(rows({0: str(batch_no), batch_no: str(batch_no)}))
    assert content(table.read()) == {0: "4", 1: "1", 2: "2", 3: "3", 4: "4"}
    assert len(table.live_folders()) == 2


def test_commit_conflict_retries_with_next_commit_number(
    spark, tmp_path, table, rows, monkeypatch
):
    other_writer = SPEC.at(spark, str(tmp_path))
    original_write_text = Folder.write_text

    def inject_concurrent_commit(*args):
        monkeypatch.undo()
        other_writer.append(rows({1: "first", 2: "first"}))
        original_write_text(*args)

    monkeypatch.setattr(Folder, "write_text", inject_concurrent_commit)
    assert table.append(rows({1: "second"}))
    assert values(other_writer.history(), "commit_no", "value") == [
        (0, "first"),
        (0, "first"),
        (1, "second"),
    ]
    assert content(other_writer.read()) == {1: "second", 2: "first"}


def test_truncated_commit_record_is_ignored(spark, tmp_path, table, rows):
    table.append(rows({1: "a"}))
    # Simulate a torn write with a synthetic, truncated commit record.
    (tmp_path / "_commits" / "000000000001.json").write_text(
        '{"added": {"/day=0": ["commit_no'
    )
    table.append(rows({2: "b"}))
    assert content(SPEC.read(spark, str(tmp_path))) == {1: "a", 2: "b"}


def test_clean_up_respects_grace_period_and_removes_only_own_folders(
    spark, tmp_path, table, rows
):
    SPEC.at(spark, str(tmp_path)).append(rows({1: "of an earlier run"}))
    other_writer_folders = table.live_folders()
    table.append(rows({1: "own", 11: "own"}))
    table.compact()
    table.clean_up()
    assert len(table.superseded_folders()) == 2
    table.clean_up(grace_s=0)
    assert table.superseded_folders() == other_writer_folders
    assert content(table.read()) == {1: "own", 11: "own"}


def test_inactive_partition_is_auto_compacted(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(table_module, "_COMMITS_UNTIL_CLOSED", 1)
    table = replace(SPEC, self_compacting=True).at(spark, str(tmp_path))
    for key in (1, 1, 11, 21):
        table.append(rows({key: "a"}))
    assert content(table.history()) == {1: "a", 11: "a", 21: "a"}
