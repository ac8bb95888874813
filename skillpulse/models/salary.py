"""Predict a job posting's salary from its required skills."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.defaults import HOLDOUT_DAY
from skillpulse.functions.dates import timestamp_literal
from skillpulse.models.features import (
    build_job_features,
    aggregate_job_skills,
    build_term_hasher,
)
from skillpulse.models.store import load_model, report_quality, save_model
from skillpulse.operators.quantiles import discrete_quantile, cumulative_value_counts
from skillpulse.sources.inputs import InputDirs, Inputs
from skillpulse.sources.warehouse import Snapshot, Transaction, Warehouse

NAME = "salary"
PREDICTIONS = "salary_predictions"

# Winsorize training salaries at these percentiles to limit the effect of monthly and mistyped values.
_PLAUSIBLE_PERCENTILES = (3, 97)
# Regularization strength: shrink each skill's coefficient as if this many extra postings had shown no effect.
_PRIOR_ADS = 8


def fit_salary_model(transaction: Transaction, jobs: DataFrame) -> float | None:
    """Fit and save a ridge regression on the output of `build_job_features`.

    Return the median salary, or None if no job has a finite salary.
    """
    salary = F.col("salary")
    labelled = jobs.filter(F.abs(salary) < float("inf"))
    quantiles = [
        discrete_quantile("salary", percent)
        for percent in (*_PLAUSIBLE_PERCENTILES, 50)
    ]
    count, low, high, median = (
        cumulative_value_counts(labelled, [], "salary")
        .agg(F.max("total"), *quantiles)
        .first()
    )
    if not count:
        return None
    # Spark divides the penalty by the standard deviation of the labels, which is about a quarter of their range.
    penalty = _PRIOR_ADS / count * (high - low) / 4
    regression = LinearRegression(
        regParam=penalty, standardization=False, solver="l-bfgs", tol=1e-3
    )
    training = labelled.select(
        "terms", F.least(F.greatest(salary, F.lit(low)), F.lit(high)).alias("label")
    )
    save_model(
        transaction,
        NAME,
        Pipeline(stages=[build_term_hasher(1 << 15), regression]).fit(training),
    )
    return median


def predict_salaries(tables: Snapshot, jobs: DataFrame) -> DataFrame:
    """Add the saved model's `predicted_salary` to the output of `build_job_features`."""
    return (
        load_model(tables, NAME)
        .transform(jobs)
        .select(*jobs.columns, F.col("prediction").alias("predicted_salary"))
    )


def salary_model(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    holdout_day: date = HOLDOUT_DAY
) -> DataFrame:
    """Train on postings first seen before `holdout_day`, and predict salaries for all later postings."""
    is_holdout = F.col("first_seen") >= timestamp_literal(holdout_day)
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        jobs = transaction.stage(
            build_job_features(
                aggregate_job_skills(Inputs(spark, data_dir)["job_postings"])
            )
        )
        median = fit_salary_model(transaction, jobs.filter(~is_holdout))
        if median is None:
            scored = jobs.filter(is_holdout).withColumn(
                "predicted_salary", F.lit(None).cast("double")
            )
        else:
            scored = predict_salaries(transaction, jobs.filter(is_holdout))
        predictions = transaction.replace(
            PREDICTIONS, scored.select("job_id", "salary", "predicted_salary")
        ).read()
        errors = [
            F.avg(F.abs(F.col("salary") - pred))
            for pred in (F.col("predicted_salary"), F.lit(median))
        ]
        report_quality(
            transaction, NAME, "mean absolute error", *predictions.agg(*errors).first()
        )
    return predictions
