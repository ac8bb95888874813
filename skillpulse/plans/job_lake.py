"""Job lake maintenance and the history tables derived from its full daily snapshots."""

from bisect import bisect_left
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillpulse.functions.dates import (
    timestamp_to_date,
    parse_dotted_date,
    single_bit_mask,
)
from skillpulse.functions.salary import salary_or_null, midpoint
from skillpulse.operators.postings import with_day
from skillpulse.plans.incremental import partition_values, bootstrap_table
from skillpulse.plans.job_feed import POSTINGS
from skillpulse.runtime.scratch import materialize
from skillpulse.sources.inputs import InputDirs, Inputs
from skillpulse.sources.schemas import JOB_POSTINGS
from skillpulse.sources.warehouse import Transaction, Warehouse

# Known bad publication date and request day from the lake's initial loads.
FAULTY_PUB_DATE = "29.03.2022"
FAULTY_REQUEST_DAY = date(2022, 4, 9)
# Maximum allowed difference between a stored mean salary and the midpoint of its bounds.
MIDPOINT_TOLERANCE = 0.01


def purge_postings(transaction: Transaction, condition: Column) -> DataFrame:
    """Delete the lake rows matching `condition`, rewriting only the affected day partitions.

    Returns `rows_before` and `rows_deleted` for every day in the lake.
    """
    should_delete = condition.eqNullSafe(True)
    by_day = transaction.read(POSTINGS).groupBy("day")
    purge_counts = materialize(
        by_day.agg(
            F.count("*").alias("rows_before"),
            F.count_if(should_delete).alias("rows_deleted"),
        )
    )
    days = partition_values(purge_counts.filter(F.col("rows_deleted") > 0), "day")
    transaction.replace_partitions(
        POSTINGS, transaction.read(POSTINGS, days).filter(~should_delete), "day", days
    )
    return purge_counts


def snapshot_purge(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    pub_dates: tuple[str, ...] | None = None,
    request_days: tuple[date, ...] | None = None,
) -> DataFrame:
    """Delete rows with the given publication dates or request days from the warehouse's job lake.

    If neither is given, defaults to the two known bad dates from the initial loads. Returns each day's row count
    before and after the purge; the latter is recounted from the stored table.
    """
    if pub_dates is None and request_days is None:
        pub_dates = (FAULTY_PUB_DATE,)
        request_days = (FAULTY_REQUEST_DAY,)
    should_delete = F.col("pub_date").isin(*pub_dates or ()) | F.col("day").isin(
        *request_days or ()
    )
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as transaction:
        bootstrap_table(transaction, Inputs(spark, data_dir), POSTINGS)
    with warehouse.transaction() as transaction:
        purge_counts = purge_postings(transaction, should_delete)
    remaining = (
        warehouse.read(POSTINGS).groupBy("day").agg(F.count("*").alias("rows_after"))
    )
    return purge_counts.join(remaining, "day", "left").fillna({"rows_after": 0})


def find_rule_violations(postings: DataFrame) -> DataFrame:
    """Return the lake rows that fail validation, with the failed rule names in the `broken_rules` array."""
    technology = F.col("technology")
    lower = F.col("salary_lower_bound")
    upper = F.col("salary_upper_bound")
    published = F.col("published")
    salary = salary_or_null()
    rules = {
        "no_technology": technology.isNull() | (technology == ""),
        "padded_technology": technology.startswith(" ") | technology.endswith(" "),
        "bad_pub_date": published.isNull(),
        "future_pub_date": published > timestamp_to_date("request_date"),
        "no_salary": lower.isNull() | upper.isNull() | salary.isNull(),
        "reversed_salary": lower > upper,
        "wrong_midpoint": F.abs(salary - midpoint(lower, upper)) > MIDPOINT_TOLERANCE,
    }
    violations = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    parsed = postings.withColumn("published", parse_dotted_date(F.col("pub_date")))
    return parsed.filter(reduce(or_, rules.values())).select(
        *JOB_POSTINGS.names, violations.alias("broken_rules")
    )


def posting_validation(
    spark: SparkSession, data_dir: InputDirs, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine lake rows with an invalid technology, date or salary, and report the violations per job and rule."""
    invalid_rows = find_rule_violations(Inputs(spark, data_dir)[POSTINGS])
    quarantine = Warehouse(spark, warehouse_dir).publish(
        "posting_quarantine", invalid_rows
    )
    return (
        quarantine.withColumn("rule_name", F.explode("broken_rules"))
        .groupBy("job_id", "rule_name")
        .agg(
            F.count("*").alias("row_count"),
            F.min("request_date").alias("first_seen"),
            F.max("request_date").alias("last_seen"),
        )
    )


def snapshot_changes(postings: DataFrame) -> DataFrame:
    """Detect changes to each job between consecutive snapshot days. Days without a snapshot are skipped."""
    postings = with_day(postings)
    snapshot_days = sorted(partition_values(postings, "day")) or [date(1970, 1, 1)]
    days = F.lit(snapshot_days)
    day_offsets = [(day - snapshot_days[0]).days for day in snapshot_days]
    index_by_offset = F.lit(
        [bisect_left(day_offsets, offset) for offset in range(day_offsets[-1] + 1)]
    )
    transitions = _fact_transitions(
        postings.withColumn("step", F.get(index_by_offset, F.datediff("day", days[0])))
    )

    kind = F.col("kind")
    starts = F.col("starts")
    snapshot_index = F.col("step")
    is_online = F.col("is_online")
    changes = (
        transitions.filter(snapshot_index.between(1, F.size(days) - 1))
        .groupBy("job_id", "step")
        .agg(
            F.bool_or(F.when(kind == "online", starts)).alias("is_online"),
            F.count_if((kind == "technology") & starts)
            .cast("int")
            .alias("technologies_added"),
            F.count_if((kind == "technology") & ~starts)
            .cast("int")
            .alias("technologies_removed"),
            F.bool_or(kind == "salary").alias("salary_differs"),
        )
    )
    has_closed = F.bool_or(~is_online).over(
        Window.partitionBy("job_id").orderBy(snapshot_index)
    )
    change_type = (
        F.when(is_online.isNull(), "edited")
        .when(~is_online, "closed")
        .when(has_closed, "reopened")
        .otherwise("opened")
    )
    return changes.select(
        F.get(days, snapshot_index).alias("day"),
        "job_id",
        change_type.alias("change_type"),
        "technologies_added",
        "technologies_removed",
        (is_online.isNull() & F.col("salary_differs")).alias("salary_changed"),
    )


def _fact_transitions(postings: DataFrame) -> DataFrame:
    """Return one row per job fact and snapshot index (`step`) at which the fact `starts` or ends.

    A fact is a job's online status, one of its technologies or one of its salaries. Facts are tracked
    independently, so a job's full state is never collected. Presence is encoded in 64-bit masks with one bit per
    snapshot, and a transition occurs wherever a mask differs from itself shifted by one bit.
    """
    kind = F.col("kind")
    block = F.col("block")
    mask = F.col("mask")
    presence_masks = postings.groupBy(
        "job_id",
        "technology",
        salary_or_null().alias("salary"),
        F.shiftright("step", 6).alias("block"),
    ).agg(F.bit_or(single_bit_mask(F.col("step") % 64)).alias("mask"))

    value = (
        F.when(kind == "technology", F.col("technology"))
        .when(kind == "salary", F.col("salary").cast("string"))
        .otherwise("")
    )
    facts = presence_masks.withColumn(
        "kind", F.explode(F.lit(["online", "technology", "salary"]))
    ).withColumn("value", value)
    # The shift carries each mask's highest bit into the next block.
    shifted = F.stack(
        F.lit(2),
        block,
        mask,
        F.shiftleft(mask, 1),
        block + 1,
        mask * 0,
        F.shiftrightunsigned(mask, 63),
    )
    fact_masks = (
        facts.dropna(subset="value")
        .select("job_id", "kind", "value", shifted.alias("block", "now", "before"))
        .filter((F.col("now") != 0) | (F.col("before") != 0))
        .groupBy("job_id", "kind", "value", "block")
        .agg(F.bit_or("now").alias("now"), F.bit_or("before").alias("before"))
    )
    current_bit = F.getbit("now", "bit")
    previous_bit = F.getbit("before", "bit")
    changed_bits = fact_masks.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(63)))
    ).filter(current_bit != previous_bit)
    return changed_bits.select(
        "job_id",
        "kind",
        (block * 64 + F.col("bit")).alias("step"),
        (current_bit == 1).alias("starts"),
    )


def job_snapshot_changes(
    spark: SparkSession, data_dir: InputDirs, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a change log of 'opened', 'closed', 'reopened' and 'edited' postings from the daily snapshots."""
    changes = snapshot_changes(Inputs(spark, data_dir)[POSTINGS])
    return Warehouse(spark, warehouse_dir).publish("job_changes", changes, "day")


def salary_history(postings: DataFrame) -> DataFrame:
    """Return one row per job and run of consecutive snapshots with the same salary.

    Postings are aggregated to one row per job and snapshot before the window functions are applied.
    """
    salary = F.col("salary_avg")
    row_number = F.col("place")
    job_window = Window.partitionBy("job_id")
    ordered_window = job_window.orderBy("request_date")
    snapshots = postings.groupBy("job_id", "request_date").agg(
        F.max(salary_or_null()).alias("salary_avg")
    )
    flagged = snapshots.withColumns(
        {
            "place": F.row_number().over(ordered_window),
            "sightings": F.count("*").over(job_window),
            "is_unchanged": salary.eqNullSafe(F.lag(salary).over(ordered_window)),
        }
    )
    return flagged.filter((row_number == 1) | ~F.col("is_unchanged")).select(
        "job_id",
        F.row_number().over(ordered_window).alias("version_no"),
        "salary_avg",
        F.col("request_date").alias("valid_from"),
        F.lead("request_date").over(ordered_window).alias("valid_to"),
        (
            F.coalesce(F.lead(row_number).over(ordered_window), F.col("sightings") + 1)
            - row_number
        ).alias("snapshots"),
    )


def job_salary_history(
    spark: SparkSession, data_dir: InputDirs, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 salary history per posting. Each version is valid until the next one starts."""
    history = salary_history(Inputs(spark, data_dir)[POSTINGS])
    return Warehouse(spark, warehouse_dir).publish("job_salary_history", history)
