"""Operators for the run log, which has one row per task attempt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    substring_index,
    try_divide,
)

from tallyhouse.functions.dates import seconds_between
from tallyhouse.operators.constraints import violates_any_rule
from tallyhouse.schema.tables import RUN_LOG

# Job name for this library's own runs. Run IDs have the form ``<job>@<drop date>``.
DAILY_JOB = "daily_load"

# Job name for requested reruns, which share the original run's ID.
RERUN_JOB = "daily_rerun"


def run_id_from_drop_date(drop_date: Column) -> Column:
    """Build the run ID for a drop date. Retries reuse the ID, so they add no duplicate entries."""
    return concat(lit(f"{DAILY_JOB}@"), drop_date.cast("string"))


def drop_date_from_run_id(run_id: Column | str) -> Column:
    """Parse the drop date from a run ID."""
    return substring_index(run_id, "@", -1).try_cast("date")


def with_duration(attempts: DataFrame) -> DataFrame:
    """Add ``duration_seconds``, which is null for unfinished attempts."""
    return attempts.withColumn(
        "duration_seconds", seconds_between(col("started_at"), col("finished_at"))
    )


def accepted(attempts: DataFrame) -> DataFrame:
    """Filter to attempts that pass all run log validation rules, and add their duration."""
    return with_duration(attempts.filter(~violates_any_rule(RUN_LOG.rules)))


def task_health(run_log: DataFrame) -> DataFrame:
    """Summarise attempts, failures, recoveries and mean successful duration per task."""
    success_duration = expr("if(status = 'SUCCESS', duration_seconds, NULL)")
    runs = run_log.groupBy("task_id", "dag_id", "dag_run_id").agg(
        count("*").alias("attempts"),
        count_if(col("status") == "FAILED").alias("failures"),
        max_by("status", struct("started_at", "run_id")).alias("outcome"),
        F.sum(success_duration).alias("seconds"),
        count(success_duration).alias("timed"),
    )
    return runs.groupBy("task_id").agg(
        count("*").alias("runs"),
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failed_attempts"),
        expr("count_if(outcome = 'FAILED')").alias("failed_runs"),
        expr("count_if(outcome = 'RUNNING')").alias("unfinished_runs"),
        expr("count_if(outcome = 'SUCCESS' AND failures > 0)").alias("recovered_runs"),
        try_divide(F.sum("seconds").cast("double"), F.sum("timed")).alias(
            "mean_seconds"
        ),
    )
