from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tallyhouse import Warehouse, runtime
from tallyhouse.errors import (
    ConcurrentWriteError,
    MissingColumnsError,
    TallyhouseError,
)
from tallyhouse.schema.tables import FACT_SALES, Table
from tests.builders import day, make_df, rows

COLUMNS = {"name": "string", "day": "date"}
PLAIN_TABLE = Table("mart.plain", COLUMNS, key=("name",), dated_by="day")
SURROGATE_KEY_TABLE = Table(
    "warehouse.keyed",
    {"id": "bigint", **COLUMNS},
    ("name",),
    "id",
    dated_by="day",
    monthly=True,
)


@pytest.fixture
def named(spark):
    def make_names_df(names, on=1):
        return make_df(
            spark, COLUMNS, ({"name": name, "day": day(on)} for name in names)
        )

    return make_names_df


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert not warehouse.exists()
    assert warehouse.read(SURROGATE_KEY_TABLE).dtypes == list(
        SURROGATE_KEY_TABLE.columns.items()
    )
    assert warehouse.read(SURROGATE_KEY_TABLE).isEmpty()


def test_writes_become_visible_atomically_on_commit(warehouse, named):
    with warehouse.transaction() as tx:
        tx.append(PLAIN_TABLE, named("a"))
        tx.append(SURROGATE_KEY_TABLE, named("b"))
        assert rows(tx.read(PLAIN_TABLE), "name") == ["a"]
        pre_commit_snapshot = warehouse.snapshot()

    assert (
        pre_commit_snapshot.read(PLAIN_TABLE).isEmpty()
        and pre_commit_snapshot.read(SURROGATE_KEY_TABLE).isEmpty()
    )
    assert [
        rows(warehouse.read(table), "name")
        for table in (PLAIN_TABLE, SURROGATE_KEY_TABLE)
    ] == [["a"], ["b"]]


def test_failed_transaction_rolls_back(warehouse, named):
    with warehouse.transaction() as tx:
        tx.append(PLAIN_TABLE, named("a"))

    with pytest.raises(MissingColumnsError, match="day"), warehouse.transaction() as tx:
        tx.replace(PLAIN_TABLE, named("b"))
        tx.append(SURROGATE_KEY_TABLE, named("c").drop("day"))

    assert rows(warehouse.read(PLAIN_TABLE), "name") == ["a"]


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse, named):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as slow_tx:
        slow_tx.append(PLAIN_TABLE, named("a"))
        with Warehouse(spark, warehouse.root.uri).transaction() as fast_tx:
            fast_tx.append(PLAIN_TABLE, named("b"))

    assert rows(warehouse.read(PLAIN_TABLE), "name") == ["b"]


def test_add_absent_preserves_existing_rows_and_assigns_higher_surrogate_keys(
    warehouse, named
):
    with warehouse.transaction() as tx:
        initial_rows = rows(tx.add_absent(SURROGATE_KEY_TABLE, named("ab")))
    for names in ("", "bcd", "abcd"):
        with warehouse.transaction() as tx:
            tx.add_absent(SURROGATE_KEY_TABLE, named(names, on=40))

    stored_rows = rows(warehouse.read(SURROGATE_KEY_TABLE))
    assert stored_rows[:2] == initial_rows and initial_rows[0][0] > 0
    assert sorted(name for _, name, _ in stored_rows) == list("abcd")
    assert len({key for key, _, _ in stored_rows}) == 4


def test_replace_dates_does_not_modify_existing_files(warehouse, named):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(warehouse.root.uri).rglob("part-*")
        }

    with warehouse.transaction() as tx:
        tx.replace(
            PLAIN_TABLE,
            named("a", on=1).union(named("b", on=2)).union(named("c", on=3)),
        )
    initial_mtimes = get_file_mtimes()
    with warehouse.transaction() as tx:
        tx.replace_dates(PLAIN_TABLE, named("x", on=2), [day(2), day(3)])
        tx.replace_dates(PLAIN_TABLE, named("y", on=2), [day(2)])

    assert rows(warehouse.read(PLAIN_TABLE)) == [("a", day(1)), ("y", day(2))]
    assert initial_mtimes.items() <= get_file_mtimes().items()


def test_read_by_date_prunes_other_month_partitions(warehouse, named):
    with warehouse.transaction() as tx:
        tx.append(
            SURROGATE_KEY_TABLE,
            named("a", on=1).union(named("b", on=2)).union(named("c", on=40)),
        )
    for path in Path(warehouse.root.uri).rglob("month_start=2026-02-01/part-*"):
        # Corrupt this partition so that the read fails unless it is pruned.
        path.write_text("not parquet")

    assert rows(warehouse.snapshot().read(SURROGATE_KEY_TABLE, [day(2)]), "name") == [
        "b"
    ]


def test_files_are_sorted_by_date_for_data_skipping(spark, warehouse):
    unsorted_records = (
        {"name": str(i), "day": day(i * 7 % 60 + 1)} for i in range(200)
    )
    with warehouse.transaction() as tx:
        tx.append(SURROGATE_KEY_TABLE, make_df(spark, COLUMNS, unsorted_records))

    files = list(Path(warehouse.root.uri).rglob("part-*"))
    dates_per_file = [pq.ParquetFile(path).read()["day"].to_pylist() for path in files]
    assert dates_per_file and all(dates == sorted(dates) for dates in dates_per_file)


def test_each_consumer_reads_each_row_exactly_once(warehouse, named):
    with warehouse.transaction() as tx:
        tx.append(PLAIN_TABLE, named("a"))
        assert rows(tx.take_unseen(PLAIN_TABLE, "early"), "name") == ["a"]
    with warehouse.transaction() as tx:
        tx.append(PLAIN_TABLE, named("b"))
        assert rows(tx.take_unseen(PLAIN_TABLE, "early"), "name") == ["b"]
        assert rows(tx.take_unseen(PLAIN_TABLE, "early"), "name") == []
        assert rows(tx.take_unseen(PLAIN_TABLE, "late"), "name") == ["a", "b"]


def test_compaction_preserves_rows_and_marks_old_folders_unused(warehouse, named):
    with warehouse.transaction() as tx:
        tx.append(PLAIN_TABLE, named("a"))
        tx.append(PLAIN_TABLE, named("b"))
        original_loads = tx.loads(PLAIN_TABLE)
        tx.rewrite(PLAIN_TABLE, file_bytes=1 << 20)

    with warehouse.transaction() as in_flight_tx:
        in_flight_tx.append(PLAIN_TABLE, named("c"))
        snapshot = warehouse.snapshot()

    assert rows(snapshot.read(PLAIN_TABLE), "name") == ["a", "b"]
    assert {
        folder.split("load=")[1] for folder in snapshot.unused_folders(PLAIN_TABLE)
    } == set(original_loads)


def test_fact_table_cannot_be_replaced(warehouse):
    with pytest.raises(ValueError, match="final"), warehouse.transaction() as tx:
        tx.replace(FACT_SALES, tx.read(FACT_SALES))


def test_shared_folder_uses_session_checkpoint_dir(spark, tmp_path):
    context = spark.sparkContext
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": str(tmp_path)}
    )

    shared_folder = runtime.get_shared_folder(session)

    assert str(tmp_path) in shared_folder
    assert runtime.get_shared_folder(session) == shared_folder


@pytest.mark.parametrize(
    ("master", "stand_in"), [("yarn", "scratch"), ("local[2]", None)]
)
def test_get_shared_folder_raises_without_checkpoint_dir(monkeypatch, master, stand_in):
    monkeypatch.setattr(runtime, "_local_scratch", stand_in)
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(TallyhouseError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
