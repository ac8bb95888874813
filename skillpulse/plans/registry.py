"""Maintain the registry of tracked technologies.

The registry is append-only: a technology is added when it ranks among the most frequent in the job lake, and
keeps the count it had at that time. This keeps time series continuous when a technology drops in the ranking.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillpulse.defaults import RUN_DAY, RUN_TIME, START_DAY, TOP_K
from skillpulse.functions.dates import timestamp_to_date, timestamp_literal
from skillpulse.operators.postings import technology_counts, with_day
from skillpulse.operators.ranking import top_per_group
from skillpulse.operators.registry import Registry
from skillpulse.sources.inputs import InputDirs, Inputs
from skillpulse.sources.schemas import TECH_REGISTRY
from skillpulse.sources.warehouse import Transaction, Warehouse

REGISTRY = "tech_registry"


def top_technologies(counts: DataFrame, run_time: datetime, top_k: int) -> DataFrame:
    """Return registry rows for the `top_k` technologies in `technology_counts`. Ties are broken by ascending name."""
    totals = counts.groupBy("technology").agg(
        F.sum("posting_count").alias("posting_count")
    )
    top = totals.orderBy(F.desc("posting_count"), "technology").limit(top_k)
    return top.withColumn("import_ts", timestamp_literal(run_time)).select(
        *TECH_REGISTRY.names
    )


def backfill_registry_entries(
    postings: DataFrame, first_day: date, last_day: date, top_k: int
) -> DataFrame:
    """Return the registry rows that daily updates would produce, timestamped at midnight on the day each is added.

    All days are ranked together from cumulative counts, so the lake is scanned once instead of once per day.
    """
    day = F.col("day")
    daily_counts = (
        with_day(postings)
        .filter(F.col("technology").isNotNull() & (day <= last_day))
        .groupBy("technology", F.greatest(day, F.lit(first_day)).alias("day"))
        .count()
        .filter(day <= last_day)
    )
    technology_window = Window.partitionBy("technology").orderBy("day")
    intervals = daily_counts.withColumns(
        {
            "posting_count": F.sum("count").over(technology_window),
            "holds_until": F.coalesce(
                F.date_sub(F.lead("day").over(technology_window), 1), F.lit(last_day)
            ),
        }
    )
    running_totals = intervals.select(
        "technology",
        "posting_count",
        F.explode(F.sequence(day, "holds_until")).alias("day"),
    )
    daily_top = top_per_group(
        running_totals, ["day"], [F.desc("posting_count"), "technology"], top_k
    )
    return daily_top.groupBy("technology").agg(
        F.min("day").cast("timestamp_ntz").alias("import_ts"),
        F.min_by("posting_count", "day").alias("posting_count"),
    )


def register_technologies(transaction: Transaction, candidates: DataFrame) -> DataFrame:
    """Insert and return the candidates that are not yet in the stored registry."""
    existing = transaction.read_or_empty(REGISTRY, TECH_REGISTRY)
    return transaction.append(
        REGISTRY, candidates.join(existing, "technology", "left_anti")
    ).read()


def bootstrap_registry(transaction: Transaction, inputs: Inputs) -> None:
    """Initialize the stored registry from the input registry if it does not exist yet."""
    input_registry = inputs.find(REGISTRY)
    if input_registry is not None:
        transaction.create_if_absent(REGISTRY, input_registry)


def registry_seed(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    run_times: tuple[datetime, ...] = (RUN_TIME, datetime(2022, 7, 2, 6)),
    top_k: int = TOP_K,
) -> DataFrame:
    """Create the registry from the most frequent technologies if it does not exist, and return it.

    The step runs once for each of `run_times`. Once the registry exists, further runs scan and write nothing.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    counts = technology_counts(Inputs(spark, data_dir)["job_postings"])
    for run_time in run_times:
        with warehouse.transaction() as transaction:
            transaction.create_if_absent(
                REGISTRY, top_technologies(counts, run_time, top_k)
            )
    return warehouse.read(REGISTRY)


def registry_update(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    top_k: int = TOP_K,
) -> DataFrame:
    """Add any of the most frequent technologies that are not yet in the registry.

    Returns the full registry with each entry's `position` and an `is_new` flag for entries added by this run.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = Inputs(spark, data_dir)
    with warehouse.transaction() as transaction:
        bootstrap_registry(transaction, inputs)
        new_entries = register_technologies(
            transaction,
            top_technologies(
                technology_counts(inputs["job_postings"]), run_time, top_k
            ),
        )
    is_new = F.col("technology").isin(new_entries.select("technology"))
    entries = Registry(warehouse.read(REGISTRY)).entries
    return entries.select(*TECH_REGISTRY.names, is_new.alias("is_new"), "position")


def registry_catchup(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    first_day: date = START_DAY,
    last_day: date = RUN_DAY,
    top_k: int = TOP_K,
) -> DataFrame:
    """Backfill missed daily registry updates and return the day each technology was added."""
    warehouse = Warehouse(spark, warehouse_dir)
    postings = Inputs(spark, data_dir)["job_postings"]
    with warehouse.transaction() as transaction:
        register_technologies(
            transaction, backfill_registry_entries(postings, first_day, last_day, top_k)
        )
    entries = Registry(warehouse.read(REGISTRY)).entries
    return entries.select(
        "technology",
        timestamp_to_date("import_ts").alias("import_day"),
        "posting_count",
        "position",
    )
