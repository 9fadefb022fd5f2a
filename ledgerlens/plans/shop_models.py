"""Customer segmentation and revenue forecasting for the shop.

Both are distributed Spark ML jobs over features that Spark aggregates from
the raw tables; nothing passes whole through the driver. Only model
parameters come back to the driver: k cluster centres, or a handful of
regression coefficients.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import month_start
from ledgerlens.operators.aggregates import grand_total, sort_small
from ledgerlens.session import checkpoint_root

RFM_FEATURES = ["recency_days", "frequency", "monetary"]


def rfm_features(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per person over delivered orders.

    Identical repeated payment rows count once. Recency is whole days from
    the person's last purchase date to the last purchase date overall.
    """
    delivered = (orders.where(F.col("order_status") == "delivered")
                 .select("order_id", "customer_id",
                         F.to_date("order_purchase_timestamp").alias("purchase_date")))
    people = delivered.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    paid = (payments.dropDuplicates().groupBy("order_id")
            .agg(F.sum("payment_value").alias("order_value")))
    rows = people.join(paid, "order_id", "left")
    last_overall = grand_total(rows, F.max("purchase_date"))
    per_person = rows.groupBy("customer_unique_id").agg(
        F.max("purchase_date").alias("last_purchase"),
        F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum("order_value"), F.lit(0)).alias("monetary"))
    return per_person.select(
        "customer_unique_id",
        F.date_diff(last_overall, F.col("last_purchase")).cast("int").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"))


def standardise(df: DataFrame, cols: list[str]) -> DataFrame:
    """Append ``z_<col>``: (value - mean) / population std, 0 where the std is 0.

    The means and deviations come from one aggregation pass; only those
    2 x len(cols) numbers reach the driver.
    """
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        mean, std = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not std:
            out = out.withColumn(f"z_{c}", F.lit(0.0))
        else:
            out = out.withColumn(f"z_{c}", (F.col(c) - F.lit(mean)) / F.lit(std))
    return out


def _distance(cols: list[str], centre: list[float]) -> Column:
    return sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centre)), F.lit(0.0))


def _nearest(cols: list[str], centres: dict[int, list[float]]) -> Column:
    """Label of the nearest centre, the lowest of equally near ones."""
    return F.array_min(F.array(*[F.struct(_distance(cols, centre).alias("distance"), F.lit(label).alias("label"))
                                 for label, centre in centres.items()]))["label"]


def lloyd_refine(points: DataFrame, cols: list[str], cluster: str, k: int) -> DataFrame:
    """Repeat Lloyd steps until each point's nearest cluster mean is its own.

    Only the k means pass from step to step. A point's cluster follows from
    them, so nothing is written in between, and every step is one aggregation
    over the different points with their counts. The same aggregation tells
    whether a point is nearer to another mean, by more than rounding, than to
    that of its present cluster; if none is, the present clusters stay. A
    cluster left without points starts anew at the point farthest from its
    mean.
    """
    checkpoint_root(points.sparkSession)
    weight = F.count(F.lit(1)).alias("_n")
    distinct = points.groupBy(*cols, cluster).agg(weight).checkpoint()

    def means(label: Column, *more: Column) -> list:
        return (distinct.groupBy(label.alias("_label"))
                .agg(*[(F.sum(F.col(c) * F.col("_n")) / F.sum("_n")).alias(c) for c in cols], *more)
                .orderBy("_label").collect())

    present: Column = F.col(cluster)
    centres = {int(r["_label"]): [r[c] for c in cols] for r in means(present)}
    while centres:
        own = F.coalesce(*[F.when(present == label, _distance(cols, centre)) for label, centre in centres.items()])
        empty = next((label for label in range(k) if label not in centres), None)
        if empty is not None:
            far = distinct.select(own.alias("_far"), *cols).orderBy(F.desc("_far"), *cols).first()
            if far["_far"] > 0:
                centres[empty] = [far[c] for c in cols]
        best = F.least(*[_distance(cols, c) for c in centres.values()], F.lit(float("inf")))
        following = _nearest(cols, centres)
        rows = means(following, F.bool_or(best < own * (1 - 1e-12)).alias("_moved"))
        if not any(r["_moved"] for r in rows):
            break
        present, centres = following, {int(r["_label"]): [r[c] for c in cols] for r in rows}
    return points.withColumn(cluster, present)


def rfm_clusters(orders: DataFrame, customers: DataFrame, payments: DataFrame,
                 k: int = 4, seed: int = 7) -> DataFrame:
    """Four buyer segments by standardised recency, frequency and spend.

    Spark ML's k-means (k-means|| initialisation, distributed Lloyd
    iterations) finds the clusters; ``lloyd_refine`` then settles the final
    assignment so every buyer is nearest to its own cluster's mean.
    """
    checkpoint_root(orders.sparkSession)
    feats = rfm_features(orders, customers, payments).checkpoint()
    z = standardise(feats, RFM_FEATURES)
    zcols = [f"z_{c}" for c in RFM_FEATURES]
    vec = VectorAssembler(inputCols=zcols, outputCol="_features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=30, tol=1e-6, featuresCol="_features",
                   predictionCol="cluster").fit(vec)
    assigned = model.transform(vec).drop("_features")
    settled = lloyd_refine(assigned, zcols, "cluster", k)
    return settled.select("customer_unique_id", "recency_days", "frequency", "monetary",
                          F.col("cluster").cast("int").alias("cluster"))


def monthly_shop_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment revenue per purchase month of orders that were not cancelled
    or unavailable; identical repeated payment rows count once."""
    live = orders.where(~F.col("order_status").isin("canceled", "unavailable"))
    paid = payments.dropDuplicates().groupBy("order_id").agg(
        F.sum("payment_value").alias("order_value"))
    rows = live.select("order_id", month_start("order_purchase_timestamp").alias("month")).join(
        paid, "order_id")
    return rows.groupBy("month").agg(F.sum("order_value").cast("double").alias("revenue"))


def revenue_forecast(orders: DataFrame, payments: DataFrame, horizon: int = 6,
                     holdout: int = 0) -> DataFrame:
    """Monthly revenue with a fitted trend-and-season model and a forecast.

    The model is a linear regression of log revenue on a month index and
    month-of-year indicators: growth compounds and the seasonal peaks scale
    with the level. It is fitted on the monthly series (one row per month,
    so the fit is tiny whatever the order volume). Returns the history
    (actual and fitted revenue) followed by ``horizon`` future months.

    With ``holdout`` the last ``holdout`` months are left out of the fit and
    forecast like future months, with their actual revenue beside the
    forecast, for measuring accuracy on months the model did not see.
    """
    checkpoint_root(orders.sparkSession)
    # One row per month: checkpointed so the model fit and the month bounds
    # do not recompute the joins behind it.
    monthly = monthly_shop_revenue(orders, payments).where(F.col("month").isNotNull()).checkpoint()
    first = grand_total(monthly, F.min("month"))
    last = grand_total(monthly, F.max("month"))
    future = (monthly.agg(F.max("month").alias("m"))
              .select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "m")
              .select(F.add_months("m", F.col("step")).alias("month"),
                      F.lit(None).cast("double").alias("revenue")))
    series = monthly.unionByName(future)
    cutoff = F.add_months(last, -holdout)
    series = series.withColumns({
        "t": F.months_between("month", first).cast("double"),
        "moy": (F.month("month") - 1).cast("double"),
        "is_forecast": F.col("month") > cutoff,
        "_log_revenue": F.log(F.col("revenue")),
    })
    # Month-of-year indicators (January is the baseline).
    seasons = [f"_m{m}" for m in range(2, 13)]
    series = series.withColumns({f"_m{m}": (F.col("moy") == m - 1).cast("double")
                                 for m in range(2, 13)})
    assembled = VectorAssembler(inputCols=["t", *seasons], outputCol="_x").transform(series)
    training = assembled.where(~F.col("is_forecast") & (F.col("revenue") > 0))
    # The normal-equation solver fits in one pass over the monthly series.
    model = LinearRegression(featuresCol="_x", labelCol="_log_revenue", regParam=1e-6,
                             solver="normal", predictionCol="_fitted_log").fit(training)
    scored = model.transform(assembled)
    return scored.transform(sort_small, "month").select(
        "month", "revenue", F.exp("_fitted_log").alias("forecast"), "is_forecast")
