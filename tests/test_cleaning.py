"""Cleaned tables keep what the mart assumes, and every row is accounted for."""

from __future__ import annotations

import pytest

from martcraft.operators.quality import source_quality
from martcraft.plans.cleaning import clean_tables
from martcraft.sources.raw import RAW_TABLE_NAMES, RawTables, read_whole
from tests import golden


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_every_row_is_clean_repeated_or_set_aside(spark, data_dir, store, sample):
    root = str(data_dir / sample)
    report = {r.table_name: r for r in clean_tables(spark, root, store).collect()}
    assert set(report) == set(RAW_TABLE_NAMES)
    for name, row in report.items():
        raw, clean, aside = read_whole(spark, root, name), store.read(f"clean_{name}"), store.read(f"quarantined_{name}")
        assert row.total_rows == raw.count() == row.repeated_rows + row.quarantined_rows + row.clean_rows
        assert clean.schema.simpleString() == raw.schema.simpleString() and aside.columns == [*raw.columns, "reason"]
        assert (clean.count(), aside.count()) == (row.clean_rows, row.quarantined_rows)
    checks = source_quality(RawTables(*(store.read(f"clean_{name}") for name in RAW_TABLE_NAMES))).collect()
    assert [r.violations for r in checks[:6]] == [0] * 6


def test_spellings_are_unified(spark, store, tmp_path):
    golden.write_golden(spark, str(tmp_path))
    # Made up for the test: one region in three spellings, and statuses and types with odd case and white space.
    users = [(1, 1, "msk "), (2, 1, "MSK"), (3, 2, "MSK"), (4, 3, " msk"), (5, 4, None), (1, 1, "MSK")]
    orders = [(1, 1, "ДОСТАВЛЕНО "), (2, 5, "Отменено"), (3, 9, None)]
    spark.createDataFrame(users, "buyer_id bigint, user_id bigint, region string").write.mode("overwrite").parquet(f"{tmp_path}/users.parquet")
    spark.createDataFrame(orders, "order_id bigint, buyer_id bigint, order_status string").write.mode("overwrite").parquet(f"{tmp_path}/market_orders.parquet")
    report = {r.table_name: tuple(r)[1:] for r in clean_tables(spark, str(tmp_path), store).collect()}
    assert report["users"] == (6, 2, 1, 1, 4) and report["market_orders"] == (3, 1, 0, 2, 1)
    assert {r.region for r in store.read("clean_users").collect()} == {"MSK"}
    assert [r.order_status for r in store.read("clean_market_orders").collect()] == ["Доставлено"]
    assert {r.reason for r in store.read("quarantined_market_orders").collect()} == {"no clean user has the buyer"}
