"""Scores and drift against SQL that ranks the rows themselves."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from martcraft.operators import features, scoring
from martcraft.operators.ranks import positions
from martcraft.sources.raw import load_raw_tables
from tests.test_sql_agreement import RAW, _rows


def _duck(root):
    con = duckdb.connect()
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    return con


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_scores_agree_with_sql(spark, data_dir, sample):
    root = str(data_dir / sample)
    got = scoring.rfm_segments(features.user_features(load_raw_tables(spark, root)))
    assert _rows(got.collect()) == _rows(_duck(root).execute(scoring.RFM_SQL).fetchall())


def test_drift_with_ties_nulls_and_a_constant_column(spark, data_dir):
    tables = load_raw_tables(spark, str(data_dir / "sf0.001"))
    old = features.user_features_as_of(tables).withColumn("used_cancel", F.lit(0)).withColumn(
        "total_order_costs", F.when(F.col("user_id") % 3 > 0, F.col("total_order_costs")))
    same = {r.feature: r.psi for r in scoring.feature_drift(old, old).collect()}
    assert set(same) == set(scoring.DRIFT_FEATURES) and all(abs(v) < 1e-12 for v in same.values())
    moved = {r.feature: r.psi for r in scoring.feature_drift(old, old.withColumn("used_cancel", F.lit(1))).collect()}
    # All old rows at 0 and all new ones above the only cut.
    assert moved.pop("used_cancel") == pytest.approx(2 * 0.9999 * 9.210340371976182) and all(abs(v) < 1e-12 for v in moved.values())


def test_positions_of_values_in_any_number_of_ranges(spark):
    values = [None, 5, 5, 5, 1, 9, 7, 7, 2]
    rows = spark.createDataFrame([("g", v) for v in values] + [(None, 1), ("h", None)], "g string, v bigint")
    kept = sorted(v for v in values if v is not None)
    want = sorted({("g", v, kept.count(v), sum(x < v for x in kept), len(kept)) for v in kept})
    for ranges in (2, 3, 50):
        assert sorted(tuple(r) for r in positions(rows, "g", "v", ranges).collect()) == want
