"""Streaming aggregates and feature tokens computed from the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.clock import truncate_to_hour
from cohortcast.operators.activity import device_activity
from cohortcast.operators.apps import with_labels
from cohortcast.operators.joins import aggregate_by_key, join_fact_tables, spread
from cohortcast.operators.rows import drop_null_rows
from cohortcast.operators.tokens import app_token_array, build_hour_slot_tokens
from cohortcast.operators.zones import (
    NO_ZONE,
    build_local_hour_histograms,
    with_event_zone,
    build_zone_grid,
)
from cohortcast.sources.batched_tables import BATCH_COLUMN, AppendTable, UpsertTable
from cohortcast.sources.schemas import FILE_ORDER_COLUMN
from cohortcast.streaming.runner import (
    RunningStream,
    deduplicate_stream,
    start_foreach_batch,
    start_upsert_stream,
)


def maintain_device_summary(
    events: DataFrame, output_dir: str, interval: str | None = None
) -> RunningStream:
    """Maintain each device's event count, mean position and time range. The state is one small row per device."""
    summary_df = device_activity(
        events, "counts", "mean_longitude", "mean_latitude", "first_ts", "last_ts"
    )
    return start_upsert_stream(summary_df, ["device_id"], output_dir, interval)


def maintain_zone_hourly_counts(
    events: DataFrame, polygons: DataFrame, output_dir: str, interval: str | None = None
) -> RunningStream:
    """Maintain distinct event and device counts per event time zone and hour, ignoring duplicate events.

    Each event emits two marker rows: one for the event and one for its device in that hour. Markers are deduplicated
    and then counted, which distributes a busy hour's devices across all state partitions instead of one large set.
    """
    valid_df = events.drop(FILE_ORDER_COLUMN).dropna(
        subset=["event_id", "device_id", "ts"]
    )
    # Adding zero normalizes -0.0 to 0.0; the state store would otherwise treat them as different keys.
    event_struct = F.struct(
        "event_id",
        "ts",
        *[(F.col(name) + 0.0).alias(name) for name in ("longitude", "latitude")],
    )
    markers_df = with_event_zone(valid_df, build_zone_grid(polygons)).select(
        F.coalesce("own_zone", F.lit(NO_ZONE)).alias("timezone"),
        truncate_to_hour(F.col("ts")).alias("hour_start"),
        "device_id",
        F.inline(F.array(event_struct, F.lit(None))),
    )
    keys = ["timezone", "hour_start"]
    counts_df = (
        deduplicate_stream(markers_df)
        .groupBy(keys)
        .agg(
            F.count("event_id").alias("n_events"),
            F.count_if(F.col("event_id").isNull()).alias("n_devices"),
        )
    )
    return start_upsert_stream(counts_df, keys, output_dir, interval)


def maintain_local_hour_tokens(
    events: DataFrame,
    polygons: DataFrame,
    offsets: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> RunningStream:
    """Maintain each device's local-hour tokens, rebucketing earlier events once its first time zone is known.

    The state is two histograms and an offset per device. Tokens whose amount is corrected to zero are deleted.
    """
    tokens_df = build_hour_slot_tokens(
        build_local_hour_histograms(events, build_zone_grid(polygons), offsets)
    )
    return start_upsert_stream(
        tokens_df,
        ["device_id", "feature"],
        output_dir,
        interval,
        removed=F.col("amount") == 0,
    )


def maintain_app_tokens(
    events: DataFrame,
    app_events: DataFrame,
    app_labels: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> RunningStream:
    """Join the event and app streams, and maintain each device's app and label tokens with first_ts.

    Either side can arrive arbitrarily late, so both are appended to a persisted log instead of being held in
    streaming state. Each micro-batch is joined to that log with a skew-aware join that splits hot event IDs.
    """
    events_df = drop_null_rows(events).select("event_id", "device_id", "ts")
    combined_df = events_df.unionByName(
        drop_null_rows(app_events.select("event_id", "app_id")),
        allowMissingColumns=True,
    )
    event_log = AppendTable(
        events.sparkSession, f"{output_dir}/seen_events", events_df.schema
    )
    app_log = AppendTable(
        events.sparkSession, f"{output_dir}/seen_apps", "event_id bigint, app_id string"
    )
    table = UpsertTable(
        events.sparkSession,
        f"{output_dir}/table",
        "device_id string, feature string, first_ts timestamp_ntz",
        ["device_id", "feature"],
        keep_lowest="first_ts",
        clustered_by="device_id",
    )

    def get_earliest_timestamps(df: DataFrame) -> DataFrame:
        return df.groupBy("device_id", "app_id").agg(F.min("ts").alias("ts"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for log in (event_log, app_log):
            log.write(batch_id, batch_df.select(log.schema.names).dropna())
        # Event IDs mostly increase over time, so this range filter lets the scans skip most of the log.
        in_id_range = F.col("event_id").between(
            *map(F.lit, batch_df.agg(F.min("event_id"), F.max("event_id")).first())
        )
        all_events_df, all_apps_df = (
            log.read(before=batch_id + 1)
            .where(in_id_range)
            .withColumn(flag_col, F.col(BATCH_COLUMN) == batch_id)
            .drop(BATCH_COLUMN)
            for log, flag_col in ((event_log, "new_event"), (app_log, "new_app"))
        )
        joined_df = join_fact_tables(all_apps_df, all_events_df, "event_id").where(
            F.col("new_event") | F.col("new_app")
        )
        device_apps_df = aggregate_by_key(
            joined_df.select("device_id", "ts", "app_id"),
            "device_id",
            get_earliest_timestamps,
            all_events_df,
        )
        partitioned_df = spread(
            with_labels(device_apps_df, app_labels), "device_id", [device_apps_df]
        )
        tokens_df = partitioned_df.withColumn("feature", F.explode(app_token_array()))
        table.upsert(
            batch_id, tokens_df.groupBy(table.keys).agg(F.min("ts").alias("first_ts"))
        )

    query = start_foreach_batch(
        combined_df, "append", process_batch, output_dir, interval
    )
    return RunningStream(query, table.read)
