"""Streaming jobs over temperature readings."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from frostline import storage
from frostline.concurrency import run_concurrently
from frostline.frames import create_small_df
from frostline.functions import exprs, numbers
from frostline.functions.calendar import (
    DATE_FROM_READING,
    YEAR_MONTH_FROM_READING,
    find_missing_dates,
)
from frostline.operators.history import compute_record_extremes
from frostline.operators.joins import get_advisory_partition_bytes, join_dimension
from frostline.operators.quality import BAND
from frostline.operators.readings import plausible, usable
from frostline.operators.rollup import MERGE_AGGS, PARTIAL_AGGS, MEAN_FROM_PARTIALS
from frostline.operators.sequences import build_daily_periods, merge_periods
from frostline.operators.slices import ROWS_PER_SLICE
from frostline.schemas import EXTRACT, MONTHLY_METRIC_COLUMNS
from frostline.sinks.upserts import UpsertTable, start_table
from frostline.streaming.jobs import (
    StreamJob,
    start_upsert_stream,
    start_append_stream,
    start_foreach_batch,
)

# The deduplicated readings table is partitioned by year and by this many hash buckets of station_id.
STATION_BUCKETS = 16

# Estimated row size: station_id, observed_at and temperature_celsius take eight bytes each.
_POINT_BYTES = 24


def keep_quality_profile(
    readings: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain each extract's record count, null temperature count, missing day count and outlier bounds.

    The state for each extract holds its running moments and set of dates, so late data can fill a missing day.
    """
    profile_df = (
        readings.selectExpr(
            *EXTRACT,
            DATE_FROM_READING,
            "temperature_celsius IS NULL OR isnan(temperature_celsius) AS unmeasured",
            f"{numbers.finite_or_null('temperature_celsius')} AS temperature_celsius",
        )
        .groupBy(*EXTRACT)
        .agg(
            *exprs(
                "count(*) AS record_count",
                "count_if(unmeasured) AS null_temperatures",
                "collect_set(observed_date) AS dates",
                *BAND,
            )
        )
        .selectExpr(
            *EXTRACT,
            "record_count",
            "null_temperatures",
            f"bigint(size({find_missing_dates('dates')})) AS missing_days",
            *numbers.outlier_bounds("centre", "deviation"),
        )
    )
    return start_upsert_stream(profile_df, EXTRACT, folder, every)


def keep_daily_summary(
    readings: DataFrame, folder: str, late_hours: int = 48, every: str | None = None
) -> StreamJob:
    """Maintain a summary per station and date.

    A reading is late if it was received more than ``late_hours`` after it was observed. Unlike a watermark,
    this does not depend on what other data has arrived. Late readings are counted, excluded from the
    metrics and written to ``<folder>/late/table``.

    The query is stateless: each micro-batch's partial aggregates are merged with the stored rows for the same keys.
    """
    spark = readings.sparkSession
    keys = ("station_id", "observed_date")
    is_late = f"received_at - observed_at > INTERVAL {late_hours} HOURS"

    def aggregate_daily(df: DataFrame) -> DataFrame:
        on_time_temperature = (
            f"if({is_late}, NULL, temperature_celsius) AS temperature_celsius"
        )
        by_day = df.selectExpr(
            "station_id", DATE_FROM_READING, on_time_temperature
        ).groupBy(*keys)
        return by_day.agg(
            *exprs(
                "count_if(temperature_celsius IS NULL) AS late_readings", *PARTIAL_AGGS
            )
        )

    summary_table = UpsertTable(
        spark,
        f"{folder}/table",
        keys,
        aggregate_daily(readings).selectExpr("*", MEAN_FROM_PARTIALS).schema,
    )

    def process_batch(
        batch_df: DataFrame, batch_id: int, materialize: storage.Materializer
    ) -> None:
        def upsert_summary() -> None:
            partials_df = materialize(aggregate_daily(batch_df))
            combined_df = summary_table.read(partials_df.select(*keys)).unionByName(
                partials_df, allowMissingColumns=True
            )
            merged_df = combined_df.groupBy(*keys).agg(
                *exprs("sum(late_readings) AS late_readings", *MERGE_AGGS)
            )
            summary_table.apply(batch_id, merged_df.selectExpr("*", MEAN_FROM_PARTIALS))

        late_path = f"{folder}/late/table/batch={batch_id}"
        run_concurrently(
            spark,
            upsert_summary,
            lambda: storage.store(batch_df.filter(is_late), late_path),
        )

    query = start_foreach_batch(usable(readings), process_batch, folder, every)
    return StreamJob(
        [query],
        lambda: summary_table.read().select(
            *keys, "readings", "late_readings", *MONTHLY_METRIC_COLUMNS
        ),
    )


def append_distinct(
    readings: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Append readings deduplicated on station, time and temperature, however late the duplicates arrive.

    ``dropDuplicates`` would keep every reading in the state store indefinitely. Instead, each micro-batch is
    anti-joined against the target table, pruned to the batch's months and station buckets and then to its
    stations and dates. Replays are idempotent: they append only the rows an interrupted attempt did not write.
    """
    spark = readings.sparkSession
    path = f"{folder}/table"
    bucket_expr = f"int(pmod(xxhash64(station_id), {STATION_BUCKETS})) AS bucket"
    pruning_columns = ["year", "bucket", "month"]
    bucketed_df = usable(readings).selectExpr(
        "station_id",
        "observed_at",
        "temperature_celsius",
        *YEAR_MONTH_FROM_READING,
        bucket_expr,
    )

    def read_target() -> DataFrame:
        return storage.read_parquet_or_empty(spark, path, bucketed_df.schema)

    def append_batch(
        batch_df: DataFrame, _batch_id: int, materialize: storage.Materializer
    ) -> None:
        new_df = batch_df
        partition_stats = _count_partition_rows(batch_df)
        if skewed_buckets := {
            stats.bucket
            for stats in partition_stats
            if stats.busiest_month > ROWS_PER_SLICE
        }:
            # The skew may come from duplicates of one reading, so deduplicate before they all shuffle to one task.
            is_skewed = F.col("bucket").isin(skewed_buckets)
            new_df = batch_df.filter(~is_skewed).unionByName(
                batch_df.filter(is_skewed).distinct()
            )
        if storage.exists(spark, path):
            new_df = materialize(new_df)
            existing_df = read_target().selectExpr("*", DATE_FROM_READING)
            for name, values in zip(
                pruning_columns,
                new_df.selectExpr(
                    *(f"collect_set({name})" for name in pruning_columns)
                ).first(),
            ):
                existing_df = existing_df.filter(existing_df[name].isin(values))
            station_days_df = new_df.selectExpr(
                "station_id", DATE_FROM_READING
            ).distinct()
            new_df = new_df.join(
                join_dimension(
                    existing_df, station_days_df, station_days_df.columns, "left_semi"
                ),
                new_df.columns,
                "left_anti",
            )
        _deduplicate_and_sort(new_df, partition_stats).write.partitionBy(
            "year", "bucket"
        ).mode("append").parquet(path)

    return StreamJob(
        [start_foreach_batch(bucketed_df, append_batch, folder, every)],
        lambda: read_target().drop(*pruning_columns),
    )


def append_record_alerts(
    readings: DataFrame,
    station_map: DataFrame,
    history: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamJob:
    """Append an alert for each plausible reading that breaks its place's record high or low for that calendar month.

    The record highs and lows are snapshotted when the job first starts and are not refreshed on restart.
    """
    records_by_month = "map_from_entries(collect_list((month, struct(high_record, low_record)))) AS records"
    station_records_df = join_dimension(
        station_map,
        compute_record_extremes(history)
        .groupBy("climate_id")
        .agg(*exprs(records_by_month)),
        ["climate_id"],
    )
    records_table = start_table(
        station_records_df, f"{folder}/records", ("station_id",)
    )
    candidates_df = plausible(readings).select(
        "station_id", "observed_at", "temperature_celsius"
    )
    is_high = "temperature_celsius > high_record"
    alerts_df = (
        join_dimension(candidates_df, records_table.read(), ["station_id"], salts=16)
        .selectExpr("*", "records[month(observed_at)] AS record")
        .selectExpr("*", "record.*")
        .filter(f"{is_high} OR temperature_celsius < low_record")
        .selectExpr(
            "station_id",
            "climate_id",
            "observed_at",
            "temperature_celsius",
            f"if({is_high}, 'high', 'low') AS kind",
            f"if({is_high}, high_record, low_record) AS record_celsius",
        )
    )
    return start_append_stream(alerts_df, folder, every)


def keep_reporting_periods(
    readings: DataFrame, folder: str, within_hours: int = 36, every: str | None = None
) -> StreamJob:
    """Maintain each station's continuous reporting periods, including those still open.

    Session windows emit a period only after the watermark closes it. Instead, each micro-batch is merged with
    the stored periods of its stations, so late data can still extend a period or merge two.
    """
    table = UpsertTable(
        readings.sparkSession,
        f"{folder}/table",
        ("station_id",),
        build_daily_periods(readings).schema,
    )

    def upsert_batch(
        batch_df: DataFrame, batch_id: int, materialize: storage.Materializer
    ) -> None:
        new_periods_df = materialize(
            merge_periods(build_daily_periods(batch_df), within_hours)
        )
        table.apply(
            batch_id,
            merge_periods(
                table.read(new_periods_df.select("station_id")).unionByName(
                    new_periods_df
                ),
                within_hours,
            ),
        )

    return StreamJob(
        [
            start_foreach_batch(
                readings.select("station_id", "observed_at"),
                upsert_batch,
                folder,
                every,
            )
        ],
        table.read,
    )


def _count_partition_rows(df: DataFrame) -> list[Row]:
    """Return the row count of each (year, bucket) partition and of its largest station-month."""
    monthly_counts_df = df.groupBy("year", "bucket", "month", "station_id").count()
    return (
        monthly_counts_df.groupBy("year", "bucket")
        .agg(*exprs("sum(count) AS n_rows", "max(count) AS busiest_month"))
        .collect()
    )


def _deduplicate_and_sort(df: DataFrame, partition_stats: list[Row]) -> DataFrame:
    """Deduplicate, repartition and sort rows for writing, using one shuffle and one sort.

    Each table partition gets its own tasks, in proportion to its size, so that each task writes a single file.
    """
    task_ranges = []
    n_tasks = 0
    bytes_per_task = get_advisory_partition_bytes(df)
    for stats in partition_stats:
        n_partition_tasks = math.ceil(stats.n_rows * _POINT_BYTES / bytes_per_task)
        task_ranges.append((stats.year, stats.bucket, n_tasks, n_partition_tasks))
        n_tasks += n_partition_tasks
    # Safe to broadcast: at most STATION_BUCKETS rows per year, regardless of input size.
    task_ranges_df = create_small_df(
        df.sparkSession, task_ranges, "year int, bucket int, first_task int, share int"
    )
    dedup_key = "station_id, observed_at, temperature_celsius"
    return (
        df.join(F.broadcast(task_ranges_df), ["year", "bucket"])
        # Adding zero normalizes -0.0 to 0.0, so the stored value does not depend on arrival order.
        .withColumn("temperature_celsius", F.col("temperature_celsius") + 0.0)
        .selectExpr(
            f"first_task + pmod(hash({dedup_key}), share) AS task",
            "* EXCEPT (first_task, share)",
        )
        .repartitionById(max(n_tasks, 1), "task")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY year, bucket, month, {dedup_key}, task ORDER BY task) AS copy",
        )
        .filter("copy = 1")
        .select(*df.columns)
    )
