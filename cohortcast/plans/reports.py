"""Reports on app usage and hourly activity by class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.functions.arrays import array_sum
from cohortcast.operators.apps import get_device_apps, count_events_by_tag
from cohortcast.operators.devices import count_devices_by_class, get_labelled_devices
from cohortcast.operators.joins import join_skewed
from cohortcast.operators.ordering import lookup_by_group
from cohortcast.operators.rows import get_distinct_keys
from cohortcast.operators.zones import build_local_hour_histograms, build_zone_grid
from cohortcast.sources.tables import Tables
from cohortcast.workspace import materialize


def category_reach_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute device count, event count and reach (share of the class) per class and non-null app category."""
    tables = Tables(spark, data_dir)
    labelled = get_labelled_devices(tables.train)
    app_categories = join_skewed(
        get_distinct_keys(tables.app_labels, "app_id", "label_id"),
        get_distinct_keys(tables.categories, "label_id", "category"),
        "label_id",
    )
    return (
        count_events_by_tag(
            tables.events, tables.app_events, materialize(app_categories), "category"
        )
        .join(labelled, "device_id")
        .groupBy("grp", "category")
        .agg(F.count("*").alias("n_devices"), F.sum("n_events").alias("n_events"))
        .withColumn(
            "reach",
            F.col("n_devices")
            / lookup_by_group(F.col("grp"), count_devices_by_class(labelled)),
        )
    )


def local_hour_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by class and local hour. Devices are weighted equally in `mean_share`."""
    tables = Tables(spark, data_dir)
    devices = (
        build_local_hour_histograms(
            tables.events, build_zone_grid(tables.polygons), tables.offsets
        )
        .join(get_labelled_devices(tables.train), "device_id")
        .withColumn("n_used", array_sum(F.col("hour_counts")))
        .where(F.col("n_used") > 0)
    )
    hourly_counts = devices.select(
        "grp", "n_used", F.posexplode("hour_counts").alias("local_hour", "n")
    )
    return hourly_counts.groupBy("grp", "local_hour").agg(
        F.sum("n").alias("n_events"),
        F.count_if(F.col("n") > 0).alias("n_devices"),
        F.avg(F.col("n") / F.col("n_used")).alias("mean_share"),
    )


def top_apps_by_class(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the `top` apps in each class by device count, with their lift over the overall share."""
    tables = Tables(spark, data_dir)
    labelled = get_labelled_devices(tables.train).select("device_id", "grp")
    device_apps = materialize(
        get_device_apps(tables.events, tables.app_events).join(labelled, "device_id")
    )
    class_sizes = count_devices_by_class(
        device_apps.select("device_id", "grp").distinct()
    )
    counts = device_apps.groupBy("grp", "app_id").agg(F.count("*").alias("n_devices"))
    overall = counts.groupBy("app_id").agg(
        (F.sum("n_devices") / sum(class_sizes.values())).alias("overall_share")
    )

    # Spark applies this rank limit in every task before the shuffle, which avoids a full sort of each class.
    rank = F.row_number().over(
        Window.partitionBy("grp").orderBy(F.desc("n_devices"), "app_id")
    )
    top_apps = counts.withColumn("app_rank", rank).where(F.col("app_rank") <= top)
    class_share = F.col("n_devices") / lookup_by_group(F.col("grp"), class_sizes)
    return top_apps.join(overall, "app_id").select(
        "grp",
        "app_rank",
        "app_id",
        "n_devices",
        class_share.alias("class_share"),
        (class_share / F.col("overall_share")).alias("lift"),
    )
