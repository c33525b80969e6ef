"""The risk that a sensor fails on a day, learned from its recent failures and warnings."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days before the first predicted one that the model learns from, and days of history that each of them needs.
TRAINING_DAYS = 60
HISTORY_DAYS = 28
FEATURES = ["failures_long", "failures_week", "failures_ever", "warnings_long"]


def sensor_days(bronze: DataFrame, sensors: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every sensor on every day, with what was known about it the day before.

    Events are counted by sensor and day first, so a busy sensor is no more
    work than a quiet one.
    """
    start = first - dt.timedelta(days=HISTORY_DAYS)
    day = F.to_date("ts_utc")
    counts = bronze.where(day.between(start, last)).groupBy("sensor_id", day.alias("day")).agg(
        F.count_if(F.col("type_msg") == "ERROR").alias("failures"), F.count_if(F.col("type_msg") == "WARNING").alias("warnings")
    )
    days = F.explode(F.sequence(F.lit(start), F.lit(last), F.expr("interval 1 day"))).alias("day")
    grid = sensors.select("sensor_id", days).join(counts, ["sensor_id", "day"], "left").na.fill(0, ["failures", "warnings"])
    along = Window.partitionBy("sensor_id").orderBy("day")

    def before(column: str, n: int) -> Column:
        return F.coalesce(F.sum(column).over(along.rowsBetween(-n, -1)), F.lit(0))

    ever = F.coalesce(F.avg("failures").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    known = {
        "failures_long": F.log1p(before("failures", HISTORY_DAYS)),
        "failures_week": F.log1p(before("failures", 7)),
        "failures_ever": F.log1p(ever * HISTORY_DAYS),
        "warnings_long": F.log1p(before("warnings", HISTORY_DAYS)),
    }
    label = (F.col("failures") > 0).cast("double").alias("failed")
    return grid.select("sensor_id", "day", label, *[c.alias(n) for n, c in known.items()]).where(F.col("day") >= first)


def failure_risk(bronze: DataFrame, sensors: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``sensor_id``, ``day`` and ``risk`` (0 to 1) for every sensor and every day from ``first`` to ``last``.

    The model, a logistic regression, learns from the days before ``first``
    only; the risk of a day also rests on the events of the days before it.
    """
    days = sensor_days(bronze, sensors, first - dt.timedelta(days=TRAINING_DAYS), last)
    past = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(days.where(F.col("day") < first))
    if past.isEmpty():
        return days.select("sensor_id", "day", F.lit(0.0).alias("risk"))
    model = LogisticRegression(labelCol="failed", regParam=1e-4).fit(past)
    # The model's formula as a plain expression keeps the prediction in generated code.
    terms = [F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)]
    score = sum(terms, F.lit(float(model.intercept)))
    return days.where(F.col("day") >= first).select("sensor_id", "day", (1 / (1 + F.exp(-score))).alias("risk"))
