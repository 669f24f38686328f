"""Tests for tables with atomic commits."""

from pathlib import Path

import pytest

from fundlens.errors import ConcurrentWriteError
from fundlens.sources import storage, tables
from fundlens.sources.schemas import Layout
from fundlens.sources.tables import APPEND, REPLACE, UPSERT, Table
from tests.support import make_df, collect_tuples

NOTES_LAYOUT = Layout("notes", {"id": "bigint", "note": "string"}, key=("id",))


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_MARKERS_PER_PAGE", 2)
    return Table(spark, tmp_path, NOTES_LAYOUT)


def test_writes_apply_in_order_with_snapshot_isolation(spark, table):
    assert collect_tuples(table.read()) == []
    table.write(make_df(spark, NOTES_LAYOUT, [(9, "gone")]), REPLACE)
    snapshot_df = table.read()
    table.write(make_df(spark, NOTES_LAYOUT, [(1, "a"), (2, "b")]), REPLACE)
    append_commit = table.write(
        make_df(spark, "note string, id bigint", [("c", 3)]), APPEND
    )
    table.write(make_df(spark, NOTES_LAYOUT, [(2, "second"), (4, "d")]), UPSERT)
    last_commit = table.write(make_df(spark, NOTES_LAYOUT, [(2, None)]), UPSERT)

    assert collect_tuples(table.read()) == [(1, "a"), (2, None), (3, "c"), (4, "d")]
    assert collect_tuples(snapshot_df) == [(9, "gone")]
    assert (table.size_after(append_commit), table.size_after(last_commit)) == (3, 4)


def test_interrupted_write_is_not_committed(spark, table):
    table.write(make_df(spark, NOTES_LAYOUT, [(1, "kept")]), REPLACE)
    with pytest.raises(InterruptedError):
        with table.writing(make_df(spark, NOTES_LAYOUT, [(2, "lost")]), REPLACE):
            raise InterruptedError
    assert collect_tuples(table.read()) == [(1, "kept")]
    assert len(table.unused_folders()) == 1


def test_batch_replay_is_idempotent(spark, table):
    for _ in range(2):
        table.write_once(make_df(spark, NOTES_LAYOUT, [(1, "a")]), APPEND, "batch-1")
    assert collect_tuples(table.read()) == [(1, "a")]


def test_concurrent_write_is_detected(spark, table):
    with pytest.raises(ConcurrentWriteError):
        with table.writing(make_df(spark, NOTES_LAYOUT, [(1, "slow")]), REPLACE):
            table.write(make_df(spark, NOTES_LAYOUT, [(1, "fast")]), REPLACE)
    assert collect_tuples(table.read()) == [(1, "fast")]


def test_upsert_compaction_preserves_rows(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_COMMITS", 2)
    table.write_once(make_df(spark, NOTES_LAYOUT, [(1, "a"), (2, "b")]), UPSERT, "one")
    table.write_once(make_df(spark, NOTES_LAYOUT, [(2, "c")]), UPSERT, "two")
    assert table.last_commit().mode == REPLACE
    table.write_once(make_df(spark, NOTES_LAYOUT, [(2, "replayed")]), UPSERT, "two")
    assert collect_tuples(table.read()) == [(1, "a"), (2, "c")]


@pytest.mark.parametrize("mode", [APPEND, UPSERT])
def test_small_batches_are_compacted_without_rewriting_base_commit(
    spark, table, monkeypatch, mode
):
    monkeypatch.setattr(tables, "MAX_LIVE_COMMITS", 4)
    base_commit = table.write(spark.range(100), REPLACE)
    for batch_id in range(5):
        table.write_once(
            make_df(spark, NOTES_LAYOUT, [(7, f"batch {batch_id}")]),
            mode,
            str(batch_id),
        )
    assert table.live_commits()[0] == base_commit and len(table.live_commits()) == 2
    row_versions = [(7, None), *((7, f"batch {batch_id}") for batch_id in range(5))]
    assert collect_tuples(table.read().filter("id = 7")) == (
        row_versions if mode == APPEND else row_versions[-1:]
    )


def test_compaction_limits_write_amplification():
    live_commit_sizes, rows_rewritten = [], 0
    for _ in range(10_000):
        live_commit_sizes.append(1)
        if len(live_commit_sizes) == tables.MAX_LIVE_COMMITS:
            num_to_compact = tables.count_writes_to_compact(live_commit_sizes)
            live_commit_sizes[-num_to_compact:] = [
                sum(live_commit_sizes[-num_to_compact:])
            ]
            rows_rewritten += live_commit_sizes[-1]
    assert rows_rewritten < 10 * 10_000


def test_live_commits_avoids_listing_full_commit_log(spark, table, monkeypatch):
    def list_names_spy(spark, path):
        listed_paths.append(path)
        return original_list_names(spark, path)

    for version in range(1, 3001):
        commit = tables.Commit(
            version, APPEND, "token", 1 if version == 2998 else version, 0, ""
        )
        page_dir = Path(table.path, "_commits", f"{version // 2:06d}")
        page_dir.mkdir(parents=True, exist_ok=True)
        (page_dir / commit.marker).touch()
    listed_paths = []
    original_list_names = storage.list_names
    monkeypatch.setattr(storage, "list_names", list_names_spy)
    assert [commit.version for commit in table.live_commits()] == [2998, 2999, 3000]
    assert len(listed_paths) <= 3
