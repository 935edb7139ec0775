from collections import Counter
from pathlib import Path
from random import Random

import pytest

from tests.support import InjectedFailure, row_multiset, get_final_plan, make_df, values
from tillbook.sources import published_table
from tillbook.sources.folders import OwnFolder
from tillbook.sources.publication import (
    ConcurrentPublishError,
    NothingPublishedError,
    Publication,
)
from tillbook.sources.published_table import PublishedTable, content_id
from tillbook.sources.schemas import SchemaError


@pytest.fixture
def table(spark, tmp_path):
    return PublishedTable(spark, str(tmp_path / "table"), ["key"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, "key bigint, value bigint", pairs).coalesce(1)


def test_read_fails_before_first_publish(table):
    with pytest.raises(NothingPublishedError):
        table.read()


def test_readers_have_snapshot_isolation(table, rows):
    table.replace(rows((1, 10), (2, 20)))
    with table.change() as change:
        change.delete(rows((1, 0)))
        change.insert(rows((1, 11)))
        snapshot_df = table.read()
        version = change.publish()
    assert row_multiset(snapshot_df) == Counter([(1, 10), (2, 20)])
    assert row_multiset(table.read()) == Counter([(1, 11), (2, 20)])
    assert values(table.deleted_by(version)) == [(1, 10)]
    assert values(table.inserted_by(version)) == [(1, 11)]


def test_random_writes_match_reference_across_compactions(table, rows, monkeypatch):
    monkeypatch.setattr(published_table, "MAX_CHANGES", 3)
    rng, keys = Random(1), [None, *range(6)]
    expected = [(key, rng.getrandbits(60)) for key in [*keys, 99] for _ in range(300)]
    base_folder = table.replace(rows(*expected)).folders[0]
    for step in range(9):
        new_rows = [(rng.choice(keys), step) for _ in range(2)]
        if step % 3:
            table.upsert(rows(*new_rows))
            expected = [
                row for row in expected if row[0] not in dict(new_rows)
            ] + new_rows
        else:
            table.append(rows(*new_rows))
            expected += new_rows
        assert row_multiset(table.read()) == Counter(expected)
        assert len(table.current().folders) <= 4
    assert table.current().folders[0] == base_folder

    uncompacted_version = table.current()
    assert content_id(table.compact()) == content_id(uncompacted_version)
    assert row_multiset(table.read()) == Counter(expected)
    assert "Join" not in get_final_plan(table.read())


def test_concurrent_publish_rejects_stale_writer(table, rows):
    table.replace(rows((1, 10)))
    with pytest.raises(ConcurrentPublishError), table.change() as stale_change:
        stale_change.insert(rows((2, 20)))
        table.append(rows((3, 30)))
        stale_change.publish()
    assert row_multiset(table.read(), "key") == {1: 1, 3: 1}
    assert table.unused_folders() == []


def test_data_is_retained_when_publish_fails_after_commit(table, rows, monkeypatch):
    original_hand_over = OwnFolder.hand_over

    def commit_then_fail(*args):
        original_hand_over(*args)
        raise InjectedFailure

    monkeypatch.setattr(OwnFolder, "hand_over", commit_then_fail)
    with pytest.raises(InjectedFailure):
        table.replace(rows((1, 10)))
    assert values(table.read()) == [(1, 10)]


def test_append_rejects_schema_mismatch(table, rows):
    table.replace(rows((1, 10)))
    with pytest.raises(SchemaError):
        table.append(rows((2, 20)).select("value", "key"))


def test_unused_folders_from_other_runs_are_listed_but_not_deleted(table, rows):
    replaced_folder = table.replace(rows((1, 10))).folders[0]
    abandoned_change = table.change()
    abandoned_change.insert(rows((2, 20)))
    table.replace(rows((3, 30)))

    assert values(table.read(), "key") == [3]
    assert table.unused_folders() == [abandoned_change.folder.path]
    unused_paths = [Path(path) for path in table.unused_folders(keep_versions=1)]
    assert {path.name for path in unused_paths} == {
        replaced_folder,
        abandoned_change.folder.name,
    }
    assert all(path.is_dir() for path in unused_paths)


def test_versions_increment_and_inherit_metadata(spark, tmp_path):
    publication = Publication(spark, str(tmp_path))
    publication.draft().publish(owner="finance", step=1)
    for version_number in range(2, 19):
        publication.draft().publish(step=version_number)
        assert publication.current().number == version_number
    assert publication.current().notes == {"owner": "finance", "step": 18}


def test_table_is_compacted_when_deleted_keys_exceed_broadcast_limit(
    table, rows, monkeypatch
):
    table.replace(rows((1, 1), (2, 2)))
    table.upsert(rows((1, 5)))
    table.compact_if_costly()
    assert len(table.current().folders) == 2
    monkeypatch.setattr(published_table, "BROADCAST_LIMIT_BYTES", 10)
    table.compact_if_costly()
    assert len(table.current().folders) == 1
    assert sorted(values(table.read())) == [(1, 5), (2, 2)]
