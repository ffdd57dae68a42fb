import pytest
from pyspark.sql import functions as F

from cohortcast.operators.joins import (
    ROWS_PER_SALT_SETTING,
    aggregate_by_key,
    join_fact_tables,
    join_skewed,
)
from cohortcast.workspace import materialize
from tests.support import collect_sorted_rows, session_settings


@pytest.fixture
def cluster(salting_spark):
    with session_settings(
        salting_spark, {ROWS_PER_SALT_SETTING: 100, "spark.sql.shuffle.partitions": 24}
    ):
        yield salting_spark


def create_skewed_df(spark, n_rows):
    """Create a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 3 == 1, F.col("id") % 1_000
    )
    return spark.range(n_rows).select(key.alias("key"), "id")


def max_partition_fraction(df):
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_distributes_hot_and_null_keys_without_changing_results(cluster, how):
    skewed_df = create_skewed_df(cluster, 30_000)
    lookup_df = skewed_df.where("key < 900").groupBy("key").count()
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    salted_df = join_skewed(skewed_df, lookup_df, "key", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
    lookup_predicate = F.coalesce("count", F.lit(0)) >= 0
    assert max_partition_fraction(unsalted_df.where(lookup_predicate)) > 0.33
    assert max_partition_fraction(salted_df.where(lookup_predicate)) < 0.1


def test_small_lookup_uses_broadcast_join_without_shuffle(cluster):
    lookup_df = materialize(cluster.range(10).toDF("key"))
    with session_settings(cluster, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        plan = (
            join_skewed(create_skewed_df(cluster, 10**9), lookup_df, "key")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_key_skewed_on_both_sides_is_salted_on_both_sides(cluster):
    left_df = create_skewed_df(cluster, 900)
    right_df = create_skewed_df(cluster, 600).withColumnRenamed("id", "other")
    joined_df = join_fact_tables(left_df, right_df, "key")
    assert sorted(joined_df.collect()) == sorted(
        left_df.join(right_df, "key").collect()
    )
    assert max_partition_fraction(joined_df) < 0.1


def test_duplicate_hot_key_rows_do_not_fan_out(cluster):
    duplicates_df = cluster.range(200_000).select(
        F.lit(7).alias("key"), (F.col("id") % 2).alias("side")
    )
    assert (
        join_fact_tables(
            duplicates_df, duplicates_df.withColumnRenamed("side", "other"), "key"
        ).count()
        == 4
    )


def test_unskewed_join_shuffles_each_fact_table_once(cluster):
    left_df = cluster.range(500).select((F.col("id") % 100).alias("key"), "id")
    joined_df = join_fact_tables(
        left_df,
        left_df.withColumnRenamed("id", "other"),
        "key",
        lambda df: df.groupBy("key").count(),
    )
    assert (
        joined_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 2
    )


def test_unsupported_join_type_raises(spark):
    with pytest.raises(ValueError, match="how"):
        join_skewed(spark.range(1), spark.range(1), "id", "full")


def test_hot_key_is_aggregated_separately_without_changing_results(cluster):
    skewed_df = create_skewed_df(cluster, 3_000).select(
        "key", (F.col("id") % 7).alias("item")
    )

    def count_items(df):
        return df.groupBy("key", "item").count()

    counts_df = aggregate_by_key(skewed_df, "key", count_items, skewed_df)
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(count_items(skewed_df))
    assert "LeftSemi" in counts_df._jdf.queryExecution().executedPlan().toString()


def test_aggregations_on_same_unskewed_key_share_one_shuffle(cluster):
    input_df = cluster.range(500).select(
        (F.col("id") % 100).alias("key"), (F.col("id") % 7).alias("item")
    )
    counts_df = (
        aggregate_by_key(input_df, "key", lambda df: df.distinct(), input_df)
        .groupBy("key")
        .count()
    )
    assert (
        counts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )
