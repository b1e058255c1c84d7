"""The mart and reports on the hand-worked fixture, plus one-off edge cases."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from golden import CANCELED, DELIVERED, ITEMS, ORDERS, USERS, golden_tables, ts, write_golden

from martcraft.operators import features, orders, quality, reports
from martcraft.plans import pipeline
from martcraft.schemas import MART, MART_COLUMNS

D = Decimal


def mart_by_key(spark, **variants):
    rows = features.user_features(golden_tables(spark, **variants)).collect()
    return {(r.user_id, r.region): r for r in rows}


def test_top_regions_and_scope(spark):
    t = golden_tables(spark)
    top = [(r.region, r.order_count, r.region_rank) for r in orders.top_regions(t).orderBy("region_rank").collect()]
    assert top == [("MSK", 4, 1), ("SPB", 3, 2), ("NSK", 2, 3)]
    scoped = sorted(r.order_id for r in orders.scoped_orders(t).collect())
    assert scoped == list(range(1001, 1010))


def test_order_level_facts(spark):
    t = golden_tables(spark)
    costs = {r.order_id: r.order_total_cost for r in orders.order_costs(t.items).collect()}
    assert costs[1001] == D("165.00") and costs[1002] == D("220.01") and costs[1007] == D("10.00")
    assert 1008 not in costs
    ratings = {r.order_id: r.review_score for r in orders.order_ratings(t).collect()}
    assert ratings[1001] == 4.5 and ratings[1002] == 3.0 and ratings[1006] == 0.0
    assert ratings[1007] is None and ratings[1003] is None
    flags = {r.order_id: (r.used_money_transfer, r.used_installments, r.used_promocode)
             for r in orders.payment_flags(t.payments).collect()}
    assert flags[1001] == (1, 0, 1)
    assert flags[1004] == (0, 0, 0)  # a transfer numbered 2 does not count
    assert flags[1006] == (0, 0, 0)  # NULL instalments satisfy no test
    assert flags[1007] == (0, 0, 0)
    assert flags[1008] == (1, 1, 0)


def test_mart_values(spark):
    mart = mart_by_key(spark)
    assert set(mart) == {(101, "MSK"), (101, "SPB"), (102, "MSK"), (103, "SPB"), (104, "NSK")}
    expected = {
        # key: (lifetime, total, rating, rated, canceled, cancel ratio, cost, avg cost, inst, promo, transfer, inst flag, cancel flag)
        (101, "MSK"): (timedelta(days=21, hours=11), 3, D("3.75"), 2, 1, D("0.33"), D("385.01"), D("128.34"), 2, 2, 1, 1, 1),
        (101, "SPB"): (timedelta(0), 1, D("4.00"), 1, 0, D("0.00"), D("80.00"), D("80.00"), 0, 0, 0, 0, 0),
        (102, "MSK"): (timedelta(0), 1, D("-1.00"), 0, 1, D("1.00"), D("0.00"), D("0.00"), 0, 0, 0, 0, 1),
        (103, "SPB"): (timedelta(days=1, seconds=1), 2, D("0.00"), 1, 0, D("0.00"), D("20.01"), D("10.01"), 0, 0, 0, 0, 0),
        (104, "NSK"): (timedelta(hours=23), 2, D("5.00"), 1, 0, D("0.00"), None, None, 1, 0, 1, 1, 0),
    }
    for key, want in expected.items():
        r = mart[key]
        got = (r.lifetime, r.total_orders, r.avg_order_rating, r.num_orders_with_rating, r.num_canceled_orders,
               r.canceled_orders_ratio, r.total_order_costs, r.avg_order_cost, r.num_installment_orders,
               r.num_orders_with_promo, r.used_money_transfer, r.used_installments, r.used_cancel)
        assert got == want, key
    assert mart[(101, "MSK")].first_order_ts == ts("2023-01-10 23:00:00")
    assert mart[(101, "MSK")].last_order_ts == ts("2023-02-01 10:00:00")


def test_mart_schema(spark):
    mart = features.user_features(golden_tables(spark))
    assert [(f.name, f.dataType) for f in mart.schema.fields] == [(f.name, f.dataType) for f in MART.fields]


def test_reports(spark):
    mart = features.user_features(golden_tables(spark))
    seg = [tuple(r) for r in reports.segment_report(mart).collect()]
    assert seg == [("1 заказ", 2, D("1.00"), D("40.00")), ("2 - 5 заказов", 3, D("2.33"), D("57.86"))]
    top = [tuple(r) for r in reports.top_customers(mart).collect()]
    assert top == [(101, "MSK", 3, D("128.34"))]
    top2 = [tuple(r) for r in reports.top_customers(mart, min_orders=2).collect()]
    assert top2 == [(104, "NSK", 2, None), (101, "MSK", 3, D("128.34")), (103, "SPB", 2, D("10.01"))]
    regions = [tuple(r) for r in reports.region_stats(mart).collect()]
    assert regions == [
        ("MSK", 2, 4, D("96.25"), "50.00%", "50.00%", "100.00%"),
        ("SPB", 2, 3, D("33.34"), "0.00%", "0.00%", "0.00%"),
        ("NSK", 1, 2, None, "50.00%", "0.00%", "0.00%"),
    ]
    cohorts = [tuple(r) for r in reports.first_order_cohorts(mart).collect()]
    assert cohorts == [
        ("Январь", 2, 4, D("64.17"), D("1.38"), D("0.50"), 11),
        ("Март", 2, 3, D("80.00"), D("4.50"), D("0.50"), 0),
    ]


def test_tie_on_region_count_goes_to_name(spark):
    changed = [(o, b, DELIVERED if o == 1011 else s, t) for o, b, s, t in ORDERS]
    t = golden_tables(spark, orders=changed)
    top = [r.region for r in orders.top_regions(t).orderBy("region_rank").collect()]
    assert top == ["MSK", "SPB", "KZN"]


def test_null_region_can_take_a_slot_but_matches_nothing(spark):
    users = [(b, u, None if b == 5 else r) for b, u, r in USERS]
    t = golden_tables(spark, users=users)
    top = [r.region for r in orders.top_regions(t).orderBy("region_rank").collect()]
    assert top == ["MSK", "NSK", None]
    assert {r.region for r in features.user_features(t).collect()} == {"MSK", "NSK"}


def test_repeated_buyer_row_repeats_cost_not_orders(spark):
    users = USERS + [(3, 101, "SPB")]
    row = mart_by_key(spark, users=users)[(101, "SPB")]
    assert row.total_orders == 1 and row.total_order_costs == D("160.00")


def test_decimal_scores_are_divided_exactly(spark):
    from golden import REVIEWS
    reviews = [(o, None if s is None else D(s)) for o, s in REVIEWS]
    t = golden_tables(spark, reviews=reviews, review_type="decimal(10,2)")
    ratings = {r.order_id: r.review_score for r in orders.order_ratings(t).collect()}
    assert ratings[1002] == 3.5 and abs(ratings[1006] - 0.7) < 1e-12


def test_segment_bounds_and_unknown(spark):
    counts = [1, 2, 5, 6, 10, 11, 0, None]
    mart = spark.createDataFrame(
        [(i, "R", c, D("1.00")) for i, c in enumerate(counts)],
        "user_id bigint, region string, total_orders bigint, total_order_costs decimal(18,2)",
    )
    seg = [(r.segment, r.total_users) for r in reports.segment_report(mart).collect()]
    assert seg == [("1 заказ", 1), ("2 - 5 заказов", 2), ("6 - 10 заказов", 2), ("11+ заказов", 1), ("Неизвестно", 2)]


def test_sixteen_equal_customers_keep_first_fifteen_by_person(spark):
    mart = spark.createDataFrame(
        [(u, "R", 3, D("10.00")) for u in range(16, 0, -1)],
        "user_id bigint, region string, total_orders bigint, avg_order_cost decimal(18,2)",
    )
    assert [r.user_id for r in reports.top_customers(mart).collect()] == list(range(1, 16))


def test_lifetime_days_drop_part_days(spark):
    first = datetime(2023, 1, 1)
    rows = [(1, "R", first, first + timedelta(days=438, hours=23), 1, D("1.00"), D("1.00"), 0, D("1.00"), 0)]
    mart = spark.createDataFrame(
        rows,
        "user_id bigint, region string, first_order_ts timestamp_ntz, last_order_ts timestamp_ntz, "
        "total_orders bigint, avg_order_cost decimal(18,2), avg_order_rating decimal(18,2), "
        "num_orders_with_rating bigint, total_order_costs decimal(18,2), used_money_transfer int",
    ).withColumn("lifetime", F.col("last_order_ts") - F.col("first_order_ts"))
    (row,) = reports.first_order_cohorts(mart).collect()
    assert row.avg_lifetime_days == 438


def test_empty_inputs_give_empty_outputs_with_schemas(spark):
    t = golden_tables(spark, users=[], orders=[], items=[], reviews=[], payments=[])
    mart = features.user_features(t)
    assert mart.count() == 0 and tuple(mart.columns) == MART_COLUMNS
    assert reports.segment_report(mart).count() == 0
    assert reports.region_stats(mart).count() == 0
    assert reports.first_order_cohorts(mart).count() == 0
    checks = {r.check_name: r.violations for r in quality.source_quality(t).collect()}
    assert set(checks.values()) == {0} and len(checks) == 8


def test_source_quality_on_fixture(spark):
    checks = {r.check_name: r.violations for r in quality.source_quality(golden_tables(spark)).collect()}
    assert checks == {
        "duplicate_buyer_id": 0, "duplicate_order_id": 0, "order_without_buyer": 1, "null_region": 0,
        "null_item_amount": 1, "score_out_of_range": 1, "paid_order_without_first_payment": 1,
        "delivered_order_without_items": 3,
    }


def test_mart_invariants_hold_on_fixture(spark):
    t = golden_tables(spark)
    laws = {r.law: r.violations for r in quality.mart_invariants(features.user_features(t), orders.scoped_orders(t)).collect()}
    assert len(laws) == 9 and set(laws.values()) == {0}


def test_stored_mart_round_trip_and_run(spark, tmp_path, store):
    root = str(tmp_path / "raw")
    write_golden(spark, root)
    stored = pipeline.mart_store_reload(spark, root, store)
    fresh = features.user_features(golden_tables(spark))
    assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in fresh.schema]
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, fresh.collect()), key=str)
    manifest = {r.output_name: r.row_count for r in pipeline.analytics_run(spark, root, store).collect()}
    assert manifest == {"product_user_features": 5, "segment_report": 2, "top_customers_report": 1,
                        "region_stats_report": 3, "first_month_cohorts_report": 2}


def test_mart_diff_marks_added_removed_changed(spark):
    cols = "user_id bigint, region string, total_orders bigint"
    old = spark.createDataFrame([(1, "A", 1), (2, "A", 1), (None, "A", 1)], cols)
    new = spark.createDataFrame([(1, "A", 2), (3, "A", 1), (None, "A", 1)], cols)
    full = [F.lit(None).cast(f.dataType).alias(f.name) for f in MART.fields if f.name not in ("user_id", "region", "total_orders")]
    old = old.select("*", *full).select(*MART_COLUMNS)
    new = new.select("*", *full).select(*MART_COLUMNS)
    rows = {(r.user_id, r.change): r.changed_columns for r in pipeline.mart_diff(old, new).collect()}
    assert rows == {(1, "changed"): ["total_orders"], (2, "removed"): [], (3, "added"): []}


def test_items_fixture_is_unchanged():
    assert len(ITEMS) == 10 and CANCELED == "Отменено"
