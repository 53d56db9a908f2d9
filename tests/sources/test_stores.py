import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gapcast.errors import DataError, SettingsError
from gapcast.sources.files import Journal
from gapcast.sources.keyed_table import KeyedTable
from gapcast.sources.versions import DatasetInput, DatasetStore, new_version_id
from tests.builders import (
    get_executed_plan,
    collect_sorted_rows,
    get_shuffle_row_counts,
    table,
)


@pytest.fixture
def store(folder) -> DatasetStore:
    return DatasetStore(folder, folder / "registry")


def test_version_ids_are_unique_but_share_hash_for_equal_settings():
    ids = [
        new_version_id("all", settings)
        for settings in ({"a": 1, "b": 2}, {"b": 2, "a": 1}, {"a": 2})
    ]
    hashes = [
        re.fullmatch(r"all_\d{8}T\d{6}Z_([0-9a-f]{8})_[0-9a-f]{6}", version)[1]
        for version in ids
    ]
    assert ids[0] != ids[1] and hashes[0] == hashes[1] != hashes[2]


def test_readers_see_only_registered_versions(store):
    with store.publishing("a", {}, "first") as first, pytest.raises(
        DataError, match=r"available: \[\]"
    ):
        store.resolve(first.name)
    with store.publishing("a", {}, "second") as second:
        assert store.resolve().name == first.name
    assert store.versions() == {first.name: "first", second.name: "second"}
    assert store.resolve().name == second.name
    with pytest.raises(DataError, match=first.name):
        store.resolve("unknown")


def test_failed_publish_leaves_no_files(store):
    with pytest.raises(ZeroDivisionError), store.publishing("a", {}, "") as draft:
        (draft / "half.csv").write_bytes(b"")
        raise ZeroDivisionError
    assert store.base.names(hidden=True) == []


def test_recovery_moves_abandoned_drafts_but_not_unmanaged_folders(store):
    abandoned_draft = store.begin("a", {})
    (store.base / "foreign/data.csv").write_bytes(b"")
    with pytest.raises(
        DataError, match=r"not registered: \['foreign'\]"
    ), store.publishing("a", {}, ""):
        pass
    assert store.stored_versions() == ["foreign"]
    assert (store.base / "_abandoned").names() == [abandoned_draft.name]


@pytest.mark.parametrize(
    "settings",
    [{}, {"base_path": "b"}, {"path": "p", "base_path": "b", "registry_path": "r"}],
)
def test_dataset_input_requires_either_path_or_registered_version(settings):
    with pytest.raises(SettingsError):
        DatasetInput(**settings)


def test_write_record_does_not_overwrite_existing_file(folder):
    (folder / "a.json").write_record({"å": 1})
    with pytest.raises(FileExistsError):
        (folder / "a.json").write_record({})
    assert (folder.names(hidden=True), (folder / "a.json").read_record()) == (
        ["a.json"],
        {"å": 1},
    )


def test_journal_returns_latest_entry_and_rejects_duplicate_sequence_number(folder):
    journal = Journal(folder)
    assert journal.last() is None
    assert [journal.append({"note": note}) for note in "abcdefghi"] == list(
        range(1, 10)
    )
    with pytest.raises(FileExistsError):
        journal.append({"note": "late"}, number=9)
    assert journal.last() == {"number": 9, "note": "i"}


@pytest.mark.parametrize(("version", "winner"), [(None, 0), ("value", 4)])
def test_upserts_keep_one_row_per_key_across_compactions(
    spark, folder, version, winner
):
    keyed_table = KeyedTable(folder, ["key"], version, max_folders=2)
    for value in (3, 4, 1, 0):
        keyed_table.upsert(
            table(spark, "key int, value int", (None, value), (value, value))
        )
    assert collect_sorted_rows(keyed_table.read()) == [
        (None, winner),
        (0, 0),
        (1, 1),
        (3, 3),
        (4, 4),
    ]
    assert len((folder / "data").names()) - len(keyed_table.unused_folders()) <= 2


def test_full_read_shuffles_only_keys_of_latest_batch(spark, folder):
    keyed_table = KeyedTable(folder, ["key"])
    keyed_table.upsert(table(spark, "key int, value int", (None, 1), (1, 1), (2, None)))
    keyed_table.upsert(table(spark, "key int, value int", (None, None), (3, 2)))
    assert "struct<key:int,commit_no:int>" in get_executed_plan(keyed_table.read())
    assert collect_sorted_rows(keyed_table.read()) == [
        (None, None),
        (1, 1),
        (2, None),
        (3, 2),
    ]


def test_single_batch_partitions_are_read_without_shuffle(spark, folder):
    keyed_table = KeyedTable(
        folder,
        ["key"],
        partitions={"tens": F.floor(F.col("key") / 10), "parity": F.col("key") % 2},
    )
    expected = {}
    for value, keys in enumerate(([None, *range(-10, 40)], [], [None, -3, 50])):
        keyed_table.upsert(
            table(spark, "key int, value int", *((key, value) for key in keys))
        )
        expected |= dict.fromkeys(keys, value)
        assert collect_sorted_rows(keyed_table.read()) == list(expected.items())
    # Shuffled rows: the null key, the five negative odd keys, and the two updates (null and -3).
    assert get_shuffle_row_counts(keyed_table.read(), "value") == [8]


def test_failed_upsert_leaves_table_unchanged(spark, folder):
    keyed_table = KeyedTable(folder, ["id"])
    keyed_table.upsert(spark.range(2).withColumn("value", F.lit("old")))
    with pytest.raises(Exception, match="stopped"):
        keyed_table.upsert(
            spark.range(2).withColumn("value", F.raise_error("stopped").cast("string"))
        )
    with pytest.raises(DataError, match="other columns"):
        keyed_table.upsert(spark.range(2))
    assert collect_sorted_rows(keyed_table.read()) == [(0, "old"), (1, "old")]
