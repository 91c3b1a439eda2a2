"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from linkloom.operators.joins import skew_join, approx_semi_join_filter
from linkloom.queries.annotation import annotate_articles, extract_links
from linkloom.queries.corpus import top_entities
from tests.helpers import to_multiset, get_executed_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
ADAPTIVE = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(
    "settings",
    [ADAPTIVE, {"spark.sql.adaptive.enabled": "false"}],
    ids=["adaptive", "salted"],
)
@pytest.mark.parametrize(
    ("how", "n_rows"), [("inner", 200_000), ("left", 300_000), ("left_semi", 200_000)]
)
def test_skew_join_spreads_hot_key_across_partitions(
    spark, configure, settings, how, n_rows
):
    configure({**NO_BROADCAST, "spark.sql.shuffle.partitions": "32", **settings})
    skewed_df = spark.range(300_000, numPartitions=16).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS key"
    )
    aggregated_df = (
        spark.range(0, 300_000, 2)
        .groupBy(col("id").cast("string").alias("key"))
        .count()
    )
    partition_stats = (
        skew_join(skewed_df, aggregated_df, "key", how)
        .groupBy(spark_partition_id())
        .agg(count("*"), F.sum("id"))
    )
    partition_sizes = [row[1] for row in partition_stats.collect()]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) < n_rows / 10


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = spark.range(200_000).transform(
        approx_semi_join_filter(spark.range(0, 200_000, 10))
    )
    assert filtered_df.filter("id % 10 = 0").count() == 20_000
    assert filtered_df.count() < 20_200


def test_each_markup_pass_runs_once_and_in_the_jvm(spark, snapshot):
    executed_plan = get_executed_plan(
        extract_links(spark, snapshot).filter(col("form") != "")
    )
    assert executed_plan.count("math expression") == 1
    assert executed_plan.count("&nbsp;") == 1
    assert "Python" not in executed_plan


def test_annotation_scans_link_targets_and_text_separately_and_once_each(
    spark, snapshot, configure
):
    configure({**NO_BROADCAST, "spark.sql.maxMetadataStringLength": "1000"})
    schemas = re.findall(
        r"ReadSchema: (.*article_id.*)",
        get_executed_plan(annotate_articles(spark, snapshot)),
    )
    assert sorted(("instance" in schema, "gaps" in schema) for schema in schemas) == [
        (False, True),
        (True, False),
    ]


def test_ranking_applies_group_limit_before_shuffle(spark, snapshot):
    assert re.search(
        r"WindowGroupLimit.*Partial", get_executed_plan(top_entities(spark, snapshot))
    )


def test_annotation_is_deterministic_after_shuffle_file_loss(
    spark, snapshot, configure
):
    configure(
        {**NO_BROADCAST, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    annotated_df = annotate_articles(spark, snapshot)
    expected = to_multiset(annotated_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(annotated_df) == expected
