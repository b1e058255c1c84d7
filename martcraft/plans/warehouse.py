"""The mart from and into tables of a warehouse schema, found by name.

The mart is written to a new folder, and then the table's location is switched
to it in one step of the catalog: a reader sees the old mart or the new one.  Old
folders stay for readers that still use them.  How long a name lasts is up to the
session's catalog; with a shared metastore, every session finds it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martcraft import schemas
from martcraft.config import DEFAULT_CONFIG, MartConfig
from martcraft.operators.features import user_features
from martcraft.plans.pipeline import MART_TABLE, reports_on
from martcraft.sources.raw import RawTables


def _quoted(*names: str) -> str:
    return ".".join(f"`{n.replace('`', '``')}`" for n in names)


def raw_tables(spark: SparkSession, schema: str) -> RawTables:
    """The five raw tables of a schema, with the columns that the mart needs."""
    return RawTables(*(spark.table(_quoted(schema, name)).select(*fields.fieldNames()) for name, fields in schemas.RAW_SCHEMAS.items()))


def publish(spark: SparkSession, rows: DataFrame, schema: str, name: str) -> None:
    """Makes ``rows`` the content of table ``name``, replacing all it had."""
    folder = f"{spark.catalog.getDatabase(schema).locationUri.rstrip('/')}/{name}-versions/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    table = _quoted(schema, name)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")


def build_mart(spark: SparkSession, schema: str, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Builds the mart from the schema's raw tables, stores it there and reads it by name in a new session."""
    publish(spark, user_features(raw_tables(spark, schema), config), schema, MART_TABLE)
    return stored_mart(spark, schema)


def stored_mart(spark: SparkSession, schema: str) -> DataFrame:
    """The schema's mart, as a session finds it that didn't store it."""
    return spark.newSession().table(_quoted(schema, MART_TABLE))


def stored_report(spark: SparkSession, schema: str, report: str = "region_stats_report", config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """One of the four mart reports over the stored mart; raw tables are not read."""
    reports = reports_on(stored_mart(spark, schema), config)
    if report not in reports:
        raise ValueError(f"unknown report {report!r}; there are {', '.join(reports)}")
    return reports[report]
