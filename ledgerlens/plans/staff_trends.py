"""Workforce reports on what goes with leaving, and on turnover over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlens.functions import month_start, to_double


def attrition_drivers(raw: DataFrame) -> DataFrame:
    """How strongly each attribute goes with leaving: correlation, and share of variance explained.

    Strength is the correlation's size for numbers. For text it compares the
    spread of the leaving rates per value with that of leaving itself. Rows
    are reduced to one per attribute and value first. The sums behind the
    correlation are exact.
    """
    texts = {f.name for f in raw.schema.fields if isinstance(f.dataType, StringType)}
    names = [c for c in raw.columns if c not in ("EmployeeNumber", "Attrition")]
    leaver = F.coalesce((F.col("Attrition") == "Yes").cast("long"), F.lit(0))
    cells = (raw.select(leaver.alias("leaver"), F.explode(F.array(*[F.struct(
        F.lit(c).alias("attribute"), F.lit(c in texts).alias("is_text"), F.col(c).cast("string").alias("value"))
        for c in names])).alias("a"))
        .groupBy("a.attribute", "a.is_text", "a.value")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("leaver").alias("left")))
    filled = F.col("value").isNotNull()
    x = F.when(~F.col("is_text"), F.col("value")).cast("decimal(12,0)")
    sums = {"n": F.when(filled, F.col("n")), "left": F.when(filled, F.col("left")),
            "x": x * F.col("n"), "xx": x * x * F.col("n"), "xleft": x * F.col("left"),
            "explained": F.when(filled, to_double("left") * F.col("left") / F.col("n"))}
    totals = cells.groupBy("attribute", "is_text").agg(
        F.count("value").alias("values"), *[F.coalesce(F.sum(v), F.lit(0)).alias(k) for k, v in sums.items()])
    n, left = (F.col(c).cast("decimal(12,0)") for c in ("n", "left"))
    total_x = F.col("x").cast("decimal(19,0)")
    spread = to_double(n * left - left * left)
    correlation = (to_double(n * F.col("xleft").cast("decimal(24,0)") - total_x * left)
                   / F.sqrt(to_double(n * F.col("xx").cast("decimal(25,0)") - total_x * total_x) * spread))
    share = (to_double(n) * F.col("explained") - to_double(left * left)) / spread
    varied = (F.col("values") > 1) & (F.col("left") > 0) & (F.col("left") < F.col("n"))
    return (totals.withColumn("correlation", F.when(varied & ~F.col("is_text"), correlation))
            .select("attribute", F.col("n").alias("employees"), "correlation",
                    F.when(varied & F.col("is_text"), F.sqrt(F.greatest(share, F.lit(0.0))))
                    .otherwise(F.abs("correlation")).alias("strength")))


def _employed(employment: DataFrame, raw: DataFrame) -> DataFrame:
    """Hire and exit dates with the employee's department, without exits dated before the hire."""
    people = raw.select("EmployeeNumber", F.col("Department").alias("department")).dropDuplicates(["EmployeeNumber"])
    valid = employment.where(F.col("ExitDate").isNull() | (F.col("ExitDate") >= F.col("HireDate")))
    return valid.join(people, "EmployeeNumber", "left")


def monthly_turnover(employment: DataFrame, raw: DataFrame) -> DataFrame:
    """Head count, hires, leavers and turnover of every department and month, without gaps.

    Exits dated before the hire are left out. Hires and exits are counted per
    month first, and the head count is their running balance.
    """
    moves = F.array(*[F.struct(month_start(day).alias("month"), F.lit(hired).alias("hired"), F.lit(gone).alias("gone"))
                      for day, hired, gone in (("HireDate", 1, 0), ("ExitDate", 0, 1))])
    monthly = (_employed(employment, raw).select("department", F.explode(moves).alias("m"))
               .where("m.month is not null").groupBy("department", "m.month")
               .agg(F.sum("m.hired").alias("hires"), F.sum("m.gone").alias("leavers")))
    by_month = F.map_from_entries(F.collect_list(F.struct("month", F.struct("hires", "leavers"))))
    spans = (monthly.groupBy("department")
             .agg(by_month.alias("seen"), F.min("month").alias("first"), F.max("month").alias("last"))
             .withColumn("last", F.max("last").over(Window.partitionBy(F.lit(0)))))
    filled = (spans.select("department", "seen", F.explode(F.sequence(
        "first", "last", F.expr("interval 1 month"))).alias("month"))
        .withColumn("cell", F.try_element_at("seen", "month"))
        .select("department", "month", *[F.coalesce(f"cell.{c}", F.lit(0)).alias(c) for c in ("hires", "leavers")]))
    before = Window.partitionBy("department").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("hires") - F.col("leavers")).over(before), F.lit(0))
    twice_mean = 2 * F.col("headcount_start") + F.col("hires") - F.col("leavers")
    return (filled.withColumn("headcount_start", start)
            .select("department", "month", "headcount_start", "hires", "leavers",
                    F.when(twice_mean != 0, 200.0 * F.col("leavers") / twice_mean).alias("turnover_pct")))


def survival_curves(employment: DataFrame, raw: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per department: the chance to stay for any length of service.

    Those still employed have served until the last date known, and leave the
    numbers at risk from then on without counting as leavers. Employees are
    counted per department and day of service first, so the windows see at
    most one row per day, however many employees there are.
    """
    people = _employed(employment, raw)
    last = people.select(F.greatest(F.max("HireDate"), F.max("ExitDate"))).scalar()
    service = F.date_diff(F.coalesce("ExitDate", last), F.col("HireDate"))
    served = (people.groupBy("department", service.alias("service_days"))
              .agg(F.count(F.lit(1)).alias("n"), F.count("ExitDate").alias("leavers")))
    by_service = Window.partitionBy("department").orderBy("service_days")
    counted = served.withColumn("at_risk", F.sum("n").over(by_service.rowsBetween(0, Window.unboundedFollowing)))
    exits = counted.where("leavers > 0")
    # Nobody is left after a day on which all leave, so only a curve's last point can be 0.
    staying = F.log1p(-F.col("leavers") / F.nullif("at_risk", "leavers"))
    return exits.select("department", "service_days", "at_risk", "leavers",
                        F.when(F.col("leavers") == F.col("at_risk"), 0.0).otherwise(F.exp(F.sum(staying).over(by_service)))
                        .alias("survival"))
