"""End-to-end runs: build and store the mart, run the reports on the stored mart,
compare two builds.

These are the jobs a scheduler calls.  The mart is written once and every
report reads the written table, so the order-level work runs once per build
however many reports follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.config import DEFAULT_CONFIG, MartConfig
from martcraft.operators.features import (
    USER_FEATURES_AS_OF_SQL,
    USER_FEATURES_SQL,
    user_features,
    user_features_as_of,
)
from martcraft.operators.quality import source_quality
from martcraft.operators.reports import first_order_cohorts, region_stats, segment_report, top_customers
from martcraft.schemas import MART_COLUMNS, MART_KEY
from martcraft.sources.raw import RawTables, load_raw_tables, require_input_schema
from martcraft.sources.store import TableStore, store_for

MART_TABLE = "product_user_features"
QUALITY_TABLE = "source_quality_report"
REPORT_NAMES = ("segment_report", "top_customers_report", "region_stats_report", "first_month_cohorts_report")


def build_and_store_mart(spark: SparkSession, root: str, store: TableStore | None = None,
                         config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Checks the inputs, builds the mart and stores it as ``product_user_features``.

    The raw tables' schemas are checked first and the job stops on a mismatch;
    the source-quality counts are stored beside the mart.  Returns the stored
    mart as read back from storage.
    """
    require_input_schema(spark, root)
    store = store or store_for(spark, root)
    tables = load_raw_tables(spark, root)
    store.write(QUALITY_TABLE, source_quality(tables, config))
    store.write(MART_TABLE, user_features(tables, config))
    return store.register(MART_TABLE)


def reports_on(mart: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """The four analyst reports over a mart."""
    return {
        "segment_report": segment_report(mart, config),
        "top_customers_report": top_customers(mart, config),
        "region_stats_report": region_stats(mart),
        "first_month_cohorts_report": first_order_cohorts(mart, config),
    }


def analytics_run(spark: SparkSession, root: str, store: TableStore | None = None,
                  config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Builds and stores the mart, writes the four reports computed from the
    stored mart, and returns a manifest of ``(output_name, row_count)``."""
    store = store or store_for(spark, root)
    build_and_store_mart(spark, root, store, config)
    stored = store.read(MART_TABLE)
    counts = [(MART_TABLE, stored.count())]
    for name, report in reports_on(stored, config).items():
        store.write(name, report)
        counts.append((name, store.read(name).count()))
    return spark.createDataFrame(counts, "output_name string, row_count bigint")


def mart_store_reload(spark: SparkSession, root: str, store: TableStore | None = None,
                      config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stores the mart and returns it as read back, types included."""
    return build_and_store_mart(spark, root, store, config).select(*MART_COLUMNS)


def mart_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys added, removed or changed between two marts, NULL equal to NULL.

    ``changed_columns`` names the differing columns in mart order; it is empty
    for added and removed keys.  One shuffle: a full outer join on the key.
    """
    values = [c for c in MART_COLUMNS if c not in MART_KEY]
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in MART_COLUMNS], F.lit(True).alias("o_present"))
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in MART_COLUMNS], F.lit(True).alias("n_present"))
    on = [F.col(f"o_{k}").eqNullSafe(F.col(f"n_{k}")) for k in MART_KEY]
    joined = o.join(n, on, "full_outer")
    in_old, in_new = F.col("o_present").isNotNull(), F.col("n_present").isNotNull()
    differing = F.filter(
        F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in values]),
        lambda x: x.isNotNull(),
    )
    change = (F.when(~in_old, F.lit("added"))
              .when(~in_new, F.lit("removed"))
              .when(F.size(differing) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    return joined.select(
        F.when(in_new, F.col("n_user_id")).otherwise(F.col("o_user_id")).alias("user_id"),
        F.when(in_new, F.col("n_region")).otherwise(F.col("o_region")).alias("region"),
        change.alias("change"),
        F.when(in_old & in_new, differing).otherwise(empty).alias("changed_columns"),
    ).where(F.col("change").isNotNull())


def mart_diff_since(tables: RawTables, cutoff: str = "2024-07-01 00:00:00",
                    config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """How the mart changed between its state at ``cutoff`` and now."""
    return mart_diff(user_features_as_of(tables, cutoff, config), user_features(tables, config))


def mart_diff_sql(old_sql: str, new_sql: str) -> str:
    """DuckDB SQL of ``mart_diff`` between two mart queries."""
    values = [c for c in MART_COLUMNS if c not in MART_KEY]
    diffs = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in values)
    return f"""
SELECT CASE WHEN n.present THEN n.user_id ELSE o.user_id END AS user_id,
       CASE WHEN n.present THEN n.region ELSE o.region END AS region,
       CASE WHEN o.present IS NULL THEN 'added' WHEN n.present IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.present AND n.present THEN list_filter([{diffs}], lambda x: x IS NOT NULL)
            ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM (SELECT *, true AS present FROM ({old_sql}) a) o
FULL OUTER JOIN (SELECT *, true AS present FROM ({new_sql}) b) n
  ON o.user_id IS NOT DISTINCT FROM n.user_id AND o.region IS NOT DISTINCT FROM n.region
WHERE o.present IS NULL OR n.present IS NULL OR len(list_filter([{diffs}], lambda x: x IS NOT NULL)) > 0
"""


MART_DIFF_SQL = mart_diff_sql(USER_FEATURES_AS_OF_SQL, USER_FEATURES_SQL)
