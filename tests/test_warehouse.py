"""The mart in a warehouse schema, found by name."""

from __future__ import annotations

import uuid

import pytest

from martcraft.operators import features, reports
from martcraft.plans import warehouse
from martcraft.sources.raw import RAW_TABLE_NAMES, table_path
from tests import golden


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def schema(spark, tmp_path):
    golden.write_golden(spark, str(tmp_path))
    name = f"shop_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/warehouse'")
    for table in RAW_TABLE_NAMES:
        spark.sql(f"CREATE TABLE {name}.{table} USING parquet LOCATION '{table_path(str(tmp_path), table)}'")
    return name


def test_other_sessions_find_the_newest_mart_by_name(spark, schema):
    want = features.user_features(golden.golden_tables(spark))
    built = warehouse.build_mart(spark, schema)
    assert built.schema.simpleString() == want.schema.simpleString() and _rows(built) == _rows(want)
    # Fewer orders: nothing of the first mart stays.
    less = spark.table(f"{schema}.market_orders").where("order_id < 1005")
    warehouse.publish(spark, less, schema, "market_orders")
    want = features.user_features(golden.golden_tables(spark, orders=golden.ORDERS[:4]))
    warehouse.build_mart(spark, schema)
    assert _rows(spark.newSession().table(f"{schema}.product_user_features")) == _rows(want)


def test_reports_need_only_the_stored_mart(spark, schema):
    mart = features.user_features(golden.golden_tables(spark))
    warehouse.build_mart(spark, schema)
    for table in RAW_TABLE_NAMES:
        spark.sql(f"DROP TABLE {schema}.{table}")
    assert _rows(warehouse.stored_report(spark, schema)) == _rows(reports.region_stats(mart))
    assert _rows(warehouse.stored_report(spark, schema, "segment_report")) == _rows(reports.segment_report(mart))
    with pytest.raises(ValueError):
        warehouse.stored_report(spark, schema, "no_such_report")
