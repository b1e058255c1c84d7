"""The table store: versions, parts, and folders that were never committed."""

from __future__ import annotations

import pytest


def _ids(df):
    return sorted(r.id for r in df.collect())


def test_newest_committed_version_wins(spark, store):
    store.write("t", spark.range(3))
    store.write("t", spark.range(5))
    assert _ids(store.read("t")) == [0, 1, 2, 3, 4]


def test_uncommitted_folder_is_invisible(spark, store):
    store.write("t", spark.range(2))
    # A write that stopped before its commit row: data on disk, no commit.
    spark.range(10).write.parquet(store.new_path("t"))
    assert _ids(store.read("t")) == [0, 1]


def test_parts_are_replaced_one_at_a_time(spark, store):
    store.write("p", spark.range(0, 2), part="a")
    store.write("p", spark.range(10, 12), part="b")
    store.write("p", spark.range(20, 21), part="a")
    assert _ids(store.read("p")) == [10, 11, 20]
    assert _ids(store.read_parts("p", {"b"})) == [10, 11]
    assert store.read_parts("p", {"missing"}) is None


def test_missing_table(spark, store):
    assert not store.exists("nothing")
    with pytest.raises(FileNotFoundError):
        store.read("nothing")


def test_register_makes_the_table_visible_to_sql(spark, store):
    store.write("visible_table", spark.range(4))
    store.register("visible_table")
    assert spark.sql("SELECT count(*) AS n FROM visible_table").first().n == 4
