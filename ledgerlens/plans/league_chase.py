"""The chasing side's chance to win, before every over.

A logistic regression (Spark ML) on the runs still needed, the wickets lost
and the overs left. Matches are dealt into folds by a hash of their id, and
each fold is scored by a model that learned from the others only.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

OVERS = 20


def chase_states(deliveries: DataFrame) -> DataFrame:
    """Runs needed and wickets lost before each over of the second innings.

    Rows repeated whole count once. Nothing of the over itself or of later
    ones goes into its row.
    """
    overs = deliveries.where("inning in (1, 2)").distinct().groupBy("match_id", "inning", "over").agg(
        F.sum("total_runs").alias("runs"), F.sum(F.when(F.col("is_wicket") == 1, 1).otherwise(0)).alias("wickets"),
        F.min("batting_team").alias("side"))
    match = Window.partitionBy("match_id")
    chase = F.col("inning") == 2
    before = match.orderBy("inning", "over").rowsBetween(Window.unboundedPreceding, -1)

    def earlier(value):
        return F.coalesce(F.sum(value).over(before), F.lit(0))

    # Runs of the first innings raise the target, those of the second lower it.
    needed = 1 + earlier(F.when(chase, -F.col("runs")).otherwise(F.col("runs")))
    return (overs.withColumn("runs_needed", needed)
            .withColumn("wickets_lost", earlier(F.when(chase, F.col("wickets")).otherwise(0)))
            .withColumn("side", F.min(F.when(chase, F.col("side"))).over(match))
            .where(chase).select("match_id", "over", "side", "runs_needed", "wickets_lost"))


def chase_win_probability(deliveries: DataFrame, matches: DataFrame, folds: int = 3) -> DataFrame:
    """``win_probability`` of every (match, over) in the second innings.

    Matches without a winner, or without a row in ``matches``, are scored but
    not learned from. Where no other match has a winner the answer is 0.5.
    """
    checkpoint_root(deliveries.sparkSession)
    left = F.greatest(OVERS - F.col("over"), F.lit(1))
    inputs = {"needed": F.col("runs_needed") / 100, "rate": F.least(F.col("runs_needed") / left, F.lit(36.0)) / 10,
              "lost": F.col("wickets_lost") / 10, "left": left / OVERS,
              "strain": F.least(F.col("runs_needed") / left, F.lit(36.0)) * F.col("wickets_lost") / 100}
    known = matches.select(F.col("id").alias("match_id"), "winner")
    rows = (chase_states(deliveries).join(known, "match_id", "left")
            .withColumn("label", (F.col("winner") == F.col("side")).cast("double"))
            .withColumns({f"_{k}": v.cast("double") for k, v in inputs.items()})
            .withColumn("fold", F.pmod(F.xxhash64("match_id"), F.lit(folds))))
    rows = VectorAssembler(inputCols=[f"_{k}" for k in inputs], outputCol="features").transform(rows).select(
        "match_id", "over", "runs_needed", "wickets_lost", "label", "fold", "features").checkpoint()
    labelled = {r["fold"]: r["n"] for r in rows.groupBy("fold").agg(F.count("label").alias("n")).collect()}
    out = None
    for k in range(folds):
        part = rows.where(F.col("fold") == k)
        if sum(n for fold, n in labelled.items() if fold != k):
            model = LogisticRegression(labelCol="label", regParam=0.01, maxIter=50).fit(
                rows.where((F.col("fold") != k) & F.col("label").isNotNull()))
            # A single outcome among the others leaves the model with one class.
            chance = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
            part = model.transform(part).withColumn("win_probability", chance)
        else:
            part = part.withColumn("win_probability", F.lit(0.5))
        part = part.select("match_id", "over", "runs_needed", "wickets_lost", "win_probability")
        out = part if out is None else out.unionByName(part)
    return out
