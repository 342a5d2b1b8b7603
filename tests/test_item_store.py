"""The store of key-value items: what a load reads, what readers see, and how buckets are merged."""

import glob

import pytest

from dockflow.operators import keyvalue as kv
from dockflow.session import new_work_dir
from dockflow.sources import buckets as bk


def items_of(spark, *items):
    """Items (table, id, source file), made up for the test."""
    return spark.createDataFrame([(t, i, f'{{"n": 1, "key": "{key}"}}') for t, i, key in items], bk.ITEMS)


def held(spark, store):
    return sorted((r.table_name, r.id, r.body.split('"')[-2]) for r in kv.read_kv_tables(spark, store).collect())


def test_loads_and_purges_open_only_the_buckets_of_their_files(spark):
    store = new_work_dir(spark, "store")
    may, june = ("data_month", "1", "may"), ("data_month", "1", "june")
    kv.kv_put(items_of(spark, may, june), store)
    (_, other), = bk.buckets_of(items_of(spark, june))
    assert (_, other) not in bk.buckets_of(items_of(spark, may))
    files = glob.glob(f"{store.removeprefix('file:')}/items/table_name=data_month/bucket={other}/*/*.parquet")
    assert files
    for path in files:
        with open(path, "wb") as file:
            file.write(b"not a table")  # damaged on purpose: whoever opens it fails
    kv.kv_put(items_of(spark, may, ("data_month", "2", "may")), store)
    kv.remove_items(items_of(spark, may), store)
    assert [r.id for r in kv.stored_beside(items_of(spark, may), store).collect()] == ["2"]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        kv.read_kv_tables(spark, store).collect()


def test_a_load_that_stops_halfway_leaves_the_old_tables(spark, monkeypatch):
    store = new_work_dir(spark, "store")
    old, new = ("data_month", "1", "may"), ("count_month", "9", "june")
    kv.replace_tables(items_of(spark, old), store)
    before = kv.read_kv_tables(spark, store)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(bk, "read_commits", lambda *a, real=bk.read_commits, calls=[]: stop() if calls else calls.append(1) or real(*a))
        with pytest.raises(RuntimeError, match="stopped"):
            kv.replace_tables(items_of(spark, new), store)
    assert held(spark, store) == [old]
    kv.replace_tables(items_of(spark, new), store)
    assert held(spark, store) == [new]
    assert before.count() == 1  # a reader that began before the switch still reads the old tables


def test_buckets_of_many_parts_are_merged(spark, monkeypatch):
    monkeypatch.setattr(bk, "MOST_PARTS", 3)
    store = new_work_dir(spark, "store")
    want = [("data_month", str(k), "may") for k in range(6)]
    for item in want:
        kv.kv_put(items_of(spark, item), store)
        assert len(bk.live_parts(spark, store)) <= 3
    assert held(spark, store) == want
