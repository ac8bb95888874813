"""Forecast hourly search interest from its daily and weekly seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillpulse.functions.dates import timestamp_to_date, timestamp_literal
from skillpulse.models.store import report_quality
from skillpulse.operators.readings import tag_readings
from skillpulse.sources.inputs import InputDirs, Inputs
from skillpulse.sources.warehouse import Warehouse

NAME = "interest_forecast"

_HOURS_PER_WEEK = 7 * 24
# Training weights decay exponentially with age, with this half-life.
_HALF_LIFE_HOURS = 4 * _HOURS_PER_WEEK


def hourly_values(readings: DataFrame, first_day: date) -> DataFrame:
    """Return the mean `value` per tag and clock `hour`, a signed offset from the start of `first_day`."""
    hour = F.datediff(timestamp_to_date("ts"), F.lit(first_day)) * 24 + F.hour("ts")
    return readings.groupBy("tag", hour.alias("hour")).agg(
        F.avg("score").alias("value")
    )


def seasonal_forecast(history: DataFrame) -> DataFrame:
    """Compute a `forecast` for hours 0 to 167 for each tag with earlier `hourly_values`.

    The forecast is the tag's recency-weighted mean multiplied by hour-of-day and day-of-week factors. Two small sets
    of factors need far less history than one estimate per hour of the week. `flat` is the unweighted mean baseline.
    """
    hour = F.col("hour")
    weight = F.pow(
        0.5, (F.max(hour).over(Window.partitionBy("tag")) - hour) / _HALF_LIFE_HOURS
    )
    totals = (
        history.withColumn("weight", weight)
        .groupBy("tag", F.pmod(hour, _HOURS_PER_WEEK).alias("hour"))
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(F.col("weight") * F.col("value")).alias("weighted"),
        )
    )
    tag_means = history.groupBy("tag").agg(F.avg("value").alias("flat"))
    horizon = tag_means.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1)))
    )

    def weighted_mean(*season_keys: Column) -> Column:
        window = Window.partitionBy("tag", *season_keys)
        return F.try_divide(
            F.sum("weighted").over(window), F.sum("weight").over(window)
        )

    def seasonal_factor(season_key: Column) -> Column:
        return F.coalesce(
            F.try_divide(weighted_mean(season_key), weighted_mean()), F.lit(1.0)
        )

    raw_forecast = (
        weighted_mean()
        * seasonal_factor(hour % 24)
        * seasonal_factor(F.floor(hour / 24))
    )
    forecast = F.least(F.greatest(raw_forecast, F.lit(0.0)), F.lit(100.0))
    return horizon.join(totals, ["tag", "hour"], "left").select(
        "tag", "hour", forecast.alias("forecast"), "flat"
    )


def interest_forecast(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    first_day: date = date(2022, 6, 24)
) -> DataFrame:
    """Forecast a week of hourly search interest per tracked technology, including actuals where available."""
    inputs = Inputs(spark, data_dir)
    readings = tag_readings(inputs["interest_hourly"], inputs.registry)
    ts = timestamp_literal(first_day) + F.make_dt_interval(hours="hour")
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        hourly = transaction.stage(hourly_values(readings, first_day))
        forecasts = seasonal_forecast(hourly.filter(F.col("hour") < 0)).join(
            hourly, ["tag", "hour"], "left"
        )
        output = forecasts.select(
            "tag", ts.alias("ts"), F.col("value").alias("actual"), "forecast", "flat"
        )
        stored = transaction.replace(NAME, output).read()
        errors = [
            F.avg(F.abs(F.col("actual") - F.col(prediction_col)))
            for prediction_col in ("forecast", "flat")
        ]
        report_quality(
            transaction, NAME, "mean absolute error", *stored.agg(*errors).first()
        )
    return stored.drop("flat")
