"""Models on the feature mart: churn scoring, behavioural segments, loyalty.

All training and scoring runs on Spark (``pyspark.ml``).  Only bounded
results reach the driver: the five segment centroids and per-feature means
and deviations, never rows of the mart.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.functions import whole_days

# Churn features: every numeric mart column, times as epoch days.
CHURN_FEATURES = (
    "total_orders", "avg_order_rating", "num_orders_with_rating", "num_canceled_orders",
    "canceled_orders_ratio", "total_order_costs", "avg_order_cost", "num_installment_orders",
    "num_orders_with_promo", "used_money_transfer", "used_installments", "used_cancel",
    "first_order_day", "last_order_day", "lifetime_days",
)

# Behavioural segment features, in this order.
SEGMENT_FEATURES = (
    "total_orders", "avg_order_cost", "avg_order_rating", "canceled_orders_ratio",
    "lifetime_days", "num_orders_with_promo", "used_money_transfer", "used_installments",
)


def _numeric_features(mart: DataFrame) -> DataFrame:
    """Mart rows with every feature as a non-NULL double (a NULL cost counts as 0)."""
    day = 86400.0
    derived = {
        "first_order_day": F.unix_micros(F.col("first_order_ts").cast("timestamp")) / (day * 1e6),
        "last_order_day": F.unix_micros(F.col("last_order_ts").cast("timestamp")) / (day * 1e6),
        "lifetime_days": whole_days(F.col("lifetime")),
    }
    cols = {c: derived.get(c, F.col(c)) for c in dict.fromkeys(CHURN_FEATURES + SEGMENT_FEATURES)}
    return mart.select("*", *[F.coalesce(e.cast("double"), F.lit(0.0)).alias(f"f_{c}") for c, e in cols.items()])


# Churn.

def churn_examples(mart: DataFrame, labels: DataFrame) -> DataFrame:
    """Mart rows with their person's churn label (labels are unique per person)."""
    return _numeric_features(mart).join(labels.select("user_id", "churned"), "user_id")


def is_holdout(user_id: F.Column) -> F.Column:
    """Persons kept out of training to measure quality: ``user_id % 5 == 0``."""
    return (user_id % 5) == 0


def train_churn_model(mart: DataFrame, labels: DataFrame) -> PipelineModel:
    """Logistic regression on standardised mart features, trained on non-held-out persons."""
    examples = churn_examples(mart, labels)
    train = examples.where(F.col("user_id").isNotNull() & ~is_holdout(F.col("user_id")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"f_{c}" for c in CHURN_FEATURES], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="churned", maxIter=100, regParam=0.001),
    ])
    return pipeline.fit(train.withColumn("churned", F.col("churned").cast("double")))


def score_churn(model: PipelineModel, mart: DataFrame) -> DataFrame:
    """``churn_probability`` in [0, 1] for every mart row."""
    scored = model.transform(_numeric_features(mart))
    return scored.select("user_id", "region", vector_to_array("probability")[1].alias("churn_probability"))


def holdout_auc(scores: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve over labelled held-out persons' rows."""
    rows = (scores.join(labels.select("user_id", "churned"), "user_id")
            .where(is_holdout(F.col("user_id")))
            .select(F.col("churn_probability").alias("rawPrediction"), F.col("churned").cast("double").alias("label")))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(rows)


# Behavioural segments.

def segment_scaling(mart: DataFrame) -> DataFrame:
    """One row per segment feature: its mean and population standard deviation."""
    feats = _numeric_features(mart)
    stats = feats.agg(*[F.struct(F.lit(c).alias("feature"), F.avg(f"f_{c}").alias("mean"),
                                 F.stddev_pop(f"f_{c}").alias("std")).alias(c) for c in SEGMENT_FEATURES])
    return stats.select(F.explode(F.array(*SEGMENT_FEATURES)).alias("s")).select("s.*")


def _standardised(mart: DataFrame, scaling: list) -> DataFrame:
    """Mart rows with ``x`` = standardised segment features; a constant feature becomes 0."""
    by_name = {r.feature: r for r in scaling}
    cols = []
    for c in SEGMENT_FEATURES:
        mean, std = by_name[c].mean or 0.0, by_name[c].std or 0.0
        value = (F.col(f"f_{c}") - F.lit(mean)) / F.lit(std) if std > 0 else F.lit(0.0)
        cols.append(value)
    return _numeric_features(mart).select("user_id", "region", F.array(*cols).alias("x"))


def _nearest_pair(centroids: list[list[float]]) -> F.Column:
    """``(d, j)``: squared distance from ``x`` to its nearest centroid and that centroid's
    index; ties go to the lower index."""
    dists = []
    for j, c in enumerate(centroids):
        d = sum((F.col("x")[i] - F.lit(float(v))) ** 2 for i, v in enumerate(c))
        dists.append(F.struct(d.alias("d"), F.lit(j).alias("j")))
    return F.array_min(F.array(*dists))


def nearest_centroid(centroids: list[list[float]]) -> F.Column:
    return _nearest_pair(centroids)["j"].cast("int")


def fit_segments(mart: DataFrame, k: int = 5, seed: int = 7) -> tuple[DataFrame, list, list]:
    """Clusters mart rows into ``k`` behavioural segments.

    Spark's k-means|| initialises and iterates; distributed Lloyd rounds then
    continue until reassigning every row to its nearest cluster mean changes
    nothing, so the assignment is a fixed point.  Each round is one
    aggregation whose result has ``k`` rows.  Returns the assignment, the
    centroids and the scaling rows.
    """
    scaling = segment_scaling(mart).collect()
    points = _standardised(mart, scaling)
    spark = mart.sparkSession
    # Every round rereads the points: materialise them once, in the shared
    # checkpoint folder when the session has one, so a lost executor costs a reread.
    points = points.checkpoint() if spark.sparkContext.getCheckpointDir() else points.cache()
    n = len(SEGMENT_FEATURES)
    try:
        if points.select("x").distinct().limit(k).count() < k:
            raise ValueError(f"{k} segments need at least {k} rows that differ in their features")
        model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="v").fit(
            points.select(array_to_vector("x").alias("v")))
        centroids = [list(map(float, c)) for c in model.clusterCenters()]
        while len(centroids) < k:  # k-means may return fewer centres: start the rest anywhere
            centroids.append(list(centroids[-1]))
        previous = None
        while True:  # each round lowers the summed distance, so this ends
            cluster = nearest_centroid(centroids)
            aggs = [F.count(F.lit(1)).alias("rows"), *[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(n)]]
            if previous is not None:
                aggs.append(F.count_if(nearest_centroid(previous) != cluster).alias("changed"))
            rows = points.groupBy(cluster.alias("cluster")).agg(*aggs).collect()
            means = {r.cluster: [float(r[f"m{i}"]) for i in range(n)] for r in rows}
            if previous is not None and len(means) == k and sum(r.changed for r in rows) == 0:
                break
            for j in range(k):
                if j not in means:  # an empty cluster restarts at the row farthest from its centroid
                    far = points.agg(F.max_by("x", _nearest_pair(centroids)["d"]).alias("x")).first()
                    means[j] = [float(v) for v in far.x]
            previous, centroids = centroids, [means[j] for j in range(k)]
        assigned = points.select("user_id", "region", nearest_centroid(centroids).alias("cluster"))
        return assigned, centroids, scaling
    finally:
        points.unpersist()


def assign_segments(mart: DataFrame, centroids: list[list[float]], scaling: list) -> DataFrame:
    """Nearest stored centroid of every mart row, features scaled with the stored scaling."""
    return _standardised(mart, scaling).select("user_id", "region", nearest_centroid(centroids).alias("cluster"))


def centroid_rows(centroids: list[list[float]]) -> list[tuple]:
    return [(j, *map(float, c)) for j, c in enumerate(centroids)]


CENTROID_SCHEMA = "cluster int, " + ", ".join(f"{c} double" for c in SEGMENT_FEATURES)
SCALING_SCHEMA = "feature string, mean double, std double"


def centroids_from_rows(rows: list) -> list[list[float]]:
    return [[float(r[c]) for c in SEGMENT_FEATURES] for r in sorted(rows, key=lambda r: r.cluster)]


# Loyalty.

LOYAL_MIN_ORDERS = 3
LOYAL_MIN_DAYS = 30
LOYAL_MIN_RATING = 4


def loyal_customers(mart: DataFrame, min_orders: int = LOYAL_MIN_ORDERS, min_days: int = LOYAL_MIN_DAYS,
                    min_rating: float = LOYAL_MIN_RATING) -> DataFrame:
    """Person-region rows that look loyal: repeat orders over at least ``min_days``,
    no cancellation, and a mean rating of at least ``min_rating`` when rated.

    ``loyalty_score`` is the number of delivered orders per month of activity
    (at least one month), for ranking loyal customers among themselves.
    """
    days = whole_days(F.col("lifetime"))
    rated_ok = (F.col("num_orders_with_rating") == 0) | (F.col("avg_order_rating") >= min_rating)
    loyal = ((F.col("total_orders") >= min_orders) & (days >= min_days)
             & (F.col("num_canceled_orders") == 0) & rated_ok)
    months = F.greatest(days / F.lit(30.0), F.lit(1.0))
    return mart.where(loyal).select(
        "user_id", "region", "total_orders", days.alias("lifetime_days"), "avg_order_rating", "avg_order_cost",
        (F.col("total_orders") / months).cast("double").alias("loyalty_score"),
    )
