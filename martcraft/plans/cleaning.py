"""Cleans the raw tables before the mart is built, and keeps what was set aside with the reason.

Spellings are unified, repeated rows dropped, and rows that break what the mart
assumes go to quarantine.  Each table is grouped by its whole rows once; the
result is stored and read for everything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.config import DEFAULT_CONFIG, MartConfig
from martcraft.functions import rescale_score
from martcraft.sources.raw import RAW_TABLE_NAMES, read_whole
from martcraft.sources.store import TableStore


def spelling_key(text: Column) -> Column:
    """Equal for spellings that differ only in case and in white space around them."""
    return F.lower(F.regexp_replace(text, "(?U)^\\s+|\\s+$", ""))


def _known_spelling(text: str, spellings: tuple[str, ...]) -> Column:
    found = F.coalesce(*[F.when(spelling_key(F.col(text)) == spelling_key(F.lit(s)), F.lit(s)) for s in spellings], F.col(text))
    return found


def _with_common_region(users: DataFrame) -> DataFrame:
    """Each region in its most frequent spelling; ties go to the first in code-point order."""
    key = spelling_key(F.col("region"))
    spellings = users.where("region is not null").groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    best = spellings.groupBy(key.alias("key")).agg(F.min(F.struct((-F.col("n")).alias("minus"), "region")).alias("best"))
    return users.join(best.select("key", F.col("best.region").alias("respelled")), key == F.col("key"), "left").drop("key")


def clean_tables(spark: SparkSession, root: str, store: TableStore, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Writes ``clean_<table>`` with the raw columns and ``quarantined_<table>`` with a ``reason`` for each raw table.

    Returns per table ``total_rows``, ``respelled_rows``, ``repeated_rows``, ``quarantined_rows`` and
    ``clean_rows``.  A rerun stores new versions; the raw tables stay as they are.
    """
    score = F.col("review_score")
    reasons = {
        "users": F.when(F.col("region").isNull(), "no region"),
        "market_orders": F.when(F.col("known_buyer").isNull(), "no clean user has the buyer"),
        "order_items": F.when(F.col("price").isNull() | F.col("delivery_cost").isNull(), "no price or delivery cost"),
        "order_reviews": F.when(score.isNotNull() & ~rescale_score(score, config).between(1, config.max_score), "score out of range"),
        "order_payments": F.lit(None).cast("string"),
    }
    respelled = {
        "users": ("region", _with_common_region),
        "market_orders": ("order_status", lambda t: t.withColumn("respelled", _known_spelling("order_status", config.scoped_statuses))),
        "order_payments": ("payment_type", lambda t: t.withColumn("respelled", _known_spelling("payment_type", (config.transfer_type, config.promo_type)))),
    }
    report = None
    for name in RAW_TABLE_NAMES:  # users before the orders, which need their clean rows
        raw = read_whole(spark, root, name)
        columns, changed = raw.columns, F.lit(False)
        if name in respelled:
            column, respell = respelled[name]
            raw = respell(raw)
            changed = ~F.col("respelled").eqNullSafe(F.col(column))
            raw = raw.select(*[F.col("respelled").alias(c) if c == column else F.col(c) for c in columns], changed.alias("changed"))
        else:
            raw = raw.withColumn("changed", changed)
        rows = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"), F.count_if("changed").alias("respelled"))
        if name == "market_orders":
            buyers = store.read("clean_users").select("buyer_id").distinct().withColumn("known_buyer", F.lit(True))
            rows = rows.join(buyers, "buyer_id", "left")
        store.write(f"sorted_{name}", rows.withColumn("reason", reasons[name]).select(*columns, "copies", "respelled", "reason"))
        rows = store.read(f"sorted_{name}")
        store.write(f"clean_{name}", rows.where("reason is null").select(*columns))
        store.write(f"quarantined_{name}", rows.where("reason is not null").select(*columns, "reason"))
        total = F.coalesce(F.sum("copies"), F.lit(0))
        counts = rows.agg(total.alias("total_rows"), F.coalesce(F.sum("respelled"), F.lit(0)).alias("respelled_rows"),
                          (total - F.count(F.lit(1))).alias("repeated_rows"), F.count("reason").alias("quarantined_rows"),
                          F.count_if(F.col("reason").isNull()).alias("clean_rows")).select(F.lit(name).alias("table_name"), "*")
        report = counts if report is None else report.union(counts)
    return report
