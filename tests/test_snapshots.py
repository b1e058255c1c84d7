"""Monthly snapshots equal the mart rebuilt at each month's cutoff."""

from __future__ import annotations

from datetime import date

from martcraft.operators import features
from martcraft.plans import snapshots
from martcraft.sources.raw import load_raw_tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_snapshots_equal_mart_at_each_cutoff(spark, data_dir, store):
    tables = load_raw_tables(spark, str(data_dir / "odd"))
    first, last = date(2022, 11, 1), date(2023, 2, 1)
    got = snapshots.store_snapshots(store, snapshots.monthly_snapshots(tables, first=first, last=last), first, last).cache()
    months = [date(2022, 11, 1), date(2022, 12, 1), date(2023, 1, 1), date(2023, 2, 1)]
    for month, cutoff in zip(months, ["2022-12-01", "2023-01-01", "2023-02-01", "2023-03-01"]):
        want = features.user_features_as_of(tables, f"{cutoff} 00:00:00")
        have = got.where(got.snapshot_month == month).drop("snapshot_month")
        assert _rows(have) == _rows(want), month
    assert got.select("snapshot_month").distinct().count() == 4


def test_rerun_of_one_month_replaces_only_that_month(spark, data_dir, store):
    tables = load_raw_tables(spark, str(data_dir / "sf0.001"))
    snapshots.store_snapshots(store, snapshots.monthly_snapshots(tables, first=date(2023, 1, 1), last=date(2023, 3, 1)), date(2023, 1, 1), date(2023, 3, 1))
    before = _rows(store.read(snapshots.SNAPSHOT_TABLE))
    snapshots.store_snapshots(store, snapshots.monthly_snapshots(tables, first=date(2023, 2, 1), last=date(2023, 2, 1)), date(2023, 2, 1), date(2023, 2, 1))
    assert _rows(store.read(snapshots.SNAPSHOT_TABLE)) == before
    assert len(store.latest_paths(snapshots.SNAPSHOT_TABLE)) == 3


def test_rerun_without_rows_empties_the_month(spark, data_dir, store):
    tables = load_raw_tables(spark, str(data_dir / "sf0.001"))
    months = date(2023, 1, 1), date(2023, 3, 1)
    stored = snapshots.store_snapshots(store, snapshots.monthly_snapshots(tables, first=months[0], last=months[1]), *months)
    assert stored.where("snapshot_month = '2023-02-01'").count() > 0
    nothing = snapshots.monthly_snapshots(tables.with_orders(tables.orders.where("false")), first=date(2023, 2, 1), last=date(2023, 2, 1))
    stored = snapshots.store_snapshots(store, nothing, date(2023, 2, 1), date(2023, 2, 1))
    assert {r[0] for r in stored.select("snapshot_month").distinct().collect()} == {months[0], months[1]}
