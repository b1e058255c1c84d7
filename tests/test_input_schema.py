"""Jobs stop when a raw table lacks a column or has it with another type."""

from __future__ import annotations

import pytest

from martcraft.functions.exact import RATING_UNITS
from martcraft.plans import jobs
from martcraft.sources.raw import InputSchemaError, read_whole
from pyspark.sql import functions as F


@pytest.mark.parametrize("change", [lambda t: t.withColumnRenamed("price", "cost"), lambda t: t.withColumn("price", F.col("price").cast("double"))])
def test_reports_and_merge_stop_on_a_changed_column(spark, data_dir, tmp_path, change):
    for name in ("users", "market_orders", "order_items", "order_reviews", "order_payments"):
        table = read_whole(spark, str(data_dir / "sf0.001"), name).limit(5)
        (change(table) if name == "order_items" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.segment_report, jobs.incremental_mart_merge, jobs.monthly_mart_snapshots):
        with pytest.raises(InputSchemaError, match="order_items.price"):
            job(spark, str(tmp_path))


def test_half_cents_are_whole_units():
    assert RATING_UNITS % 200 == 0
