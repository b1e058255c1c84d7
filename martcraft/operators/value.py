"""What each known customer will spend in the months after a snapshot.

Most customers never come back, so spend is zero for nearly all and varies widely
for the rest.  One logistic regression covers both: it tells persons who spend from
those who do not, and weighs each who does by what they spend, so large spenders pull
its scores up.  Scores times a constant, chosen so that forecasts of the examples sum
up to their real spend, are the forecasts.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.config import DEFAULT_CONFIG, MartConfig
from martcraft.operators.history import month_index
from martcraft.operators.orders import order_costs
from martcraft.operators.training import FIRST_MONTH, LABEL_MONTHS, LAST_MONTH, known_features
from martcraft.sources.raw import RawTables

# All are at least 0 and enter the model as logarithms.
VALUE_FEATURES = ("orders", "canceled", "installments", "promos", "cost_per_order", "days_since_last", "days_since_first")


def persons(marts: DataFrame) -> DataFrame:
    """``VALUE_FEATURES`` of each person at the end of each ``snapshot_month``, over all regions of ``marts``."""
    end = F.add_months("snapshot_month", 1)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("double")
    days = lambda ts: F.coalesce(F.greatest(F.datediff(end, ts), F.lit(0)), F.lit(0)).cast("double")
    sums = marts.where("user_id is not null").groupBy("snapshot_month", "user_id").agg(
        total("total_orders").alias("orders"), total("num_canceled_orders").alias("canceled"),
        total("num_installment_orders").alias("installments"), total("num_orders_with_promo").alias("promos"),
        total("total_order_costs").alias("cost"), F.max("last_order_ts").alias("last"), F.min("first_order_ts").alias("first"))
    return sums.select("snapshot_month", "user_id", "orders", "canceled", "installments", "promos",
                       F.greatest(F.col("cost") / F.greatest("orders", F.lit(1.0)), F.lit(0.0)).alias("cost_per_order"),
                       days("last").alias("days_since_last"), days("first").alias("days_since_first"))


def monthly_spend(tables: RawTables, first: date, last: date, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """``user_id, spent``: a person's delivered orders until the end of ``last``, as cost by month counted from ``first``.

    An order counts once for a person, in the month of its first row.
    """
    month = month_index(F.col("order_purchase_ts"), first)
    delivered = tables.orders.where((F.col("order_status") == config.delivered_status) & (month <= month_index(F.lit(last), first)))
    placed = (delivered.select("buyer_id", "order_id", month.alias("month"))
              .join(tables.users.where("user_id is not null").select("buyer_id", "user_id"), "buyer_id")
              .groupBy("user_id", "order_id").agg(F.min("month").alias("month")))
    return (placed.join(order_costs(tables.items), "order_id").groupBy("user_id", "month")
            .agg(F.sum("order_total_cost").cast("double").alias("cost"))
            .groupBy("user_id").agg(F.collect_list(F.struct("month", "cost")).alias("spent")))


def value_examples(tables: RawTables, first: date = FIRST_MONTH, last: date = LAST_MONTH, months: int = LABEL_MONTHS,
                   config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """``persons`` of each month from ``first`` to ``last`` with ``spend``, the cost of their orders in the ``months`` after.

    Nothing later than ``last`` is read, so ``spend`` is NULL where those months reach beyond it.
    """
    month = month_index(F.col("snapshot_month"), first)
    after = F.filter("spent", lambda s: (s.month > month) & (s.month <= month + months) & s.cost.isNotNull())
    spend = F.coalesce(F.aggregate(after, F.lit(0.0), lambda total, s: total + s.cost), F.lit(0.0))
    known = month + months <= month_index(F.lit(last), first)
    rows = persons(known_features(tables, first, last, config))
    return rows.join(monthly_spend(tables, first, last, config), "user_id", "left").select(*rows.columns, F.when(known, spend).alias("spend"))


def _logarithms(rows: DataFrame) -> DataFrame:
    return rows.select("*", *[F.log1p(c).alias(f"log_{c}") for c in VALUE_FEATURES])


def train_value_model(examples: DataFrame) -> PipelineModel:
    """A model of ``spend``, fitted to the rows that have one.  Raises ValueError if there are none."""
    known = examples.where("spend is not null")
    sums = known.agg(F.count("*").alias("rows"), F.avg(F.when(F.col("spend") > 0, F.col("spend"))).alias("mean"), F.sum("spend").alias("spend")).first()
    if not sums.rows:
        raise ValueError("no month has a known spend after it")
    assembler = VectorAssembler(inputCols=[f"log_{c}" for c in VALUE_FEATURES], outputCol="features")
    spends = F.col("spend") > 0
    train = assembler.transform(_logarithms(known)).select(
        "features", spends.cast("double").alias("spends"), F.when(spends, F.col("spend") / F.lit(sums["mean"])).otherwise(1.0).alias("weight"))
    fitted = LogisticRegression(labelCol="spends", weightCol="weight", probabilityCol="score", regParam=0.0001).fit(train)
    total = fitted.transform(train).agg(F.sum(vector_to_array("score")[1])).first()[0]
    scale = sums.spend / total if total else 0.0
    return PipelineModel([assembler, fitted, SQLTransformer(statement=f"SELECT *, {scale!r}D AS scale FROM __THIS__")])


def forecast_value(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``user_id, predicted_spend`` for each of the ``persons`` in ``rows``."""
    scored = model.transform(_logarithms(rows))
    return scored.select("user_id", (vector_to_array("score")[1] * F.col("scale")).alias("predicted_spend"))
