"""Tests that physical plans scale to large and skewed data."""

import inspect
import re

import pytest
from pyspark.sql import functions as F
from quayline.operators import dedup, graph, joins, ordering
from quayline.operators.pruning import DateRanges
from quayline.plans import extracts
from quayline.queries.catalog import all_queries
from quayline.sources.inputs import Inputs
from tests.support import make_feed_df, make_register_df, collect_tuples

# Simulate a large table with a few thousand rows: disable auto-broadcast and lower skew thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}

READ_ONLY_QUERIES = [
    name
    for name, query in all_queries().items()
    if "out_dir" not in inspect.signature(query).parameters
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def make_skewed_df(spark):
    """Return a 30,000-row DataFrame in which a third of the rows share one hot key."""
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 997).cast("string")
    )
    return spark.range(0, 30_000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_cross_join_python_udf_or_global_window(
    spark, data_dirs, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, str(data_dirs["small"])))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)
    assert not re.search(r"\bSort \[.*\n.*Exchange SinglePartition", plan)


def test_lookup_join_splits_skew_between_aggregations_on_join_key(tuned, plan_of):
    df = make_skewed_df(tuned(LARGE_SCALE_CONF))
    joined_df = joins.lookup_join(df, df.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").agg(F.sum("id"), F.sum("count"))
    totals_df.collect()
    assert "skew=true" in plan_of(totals_df)


@pytest.mark.parametrize("copies", [1, 20])
def test_enrich_distributes_hot_key_matches_across_partitions(tuned, copies):
    spark = tuned({**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": False})
    attributes_df = make_skewed_df(spark)
    keys_df = (
        attributes_df.select("key")
        .distinct()
        .select(F.explode(F.array_repeat("key", copies)))
    )
    joined_df = joins.enrich(keys_df.toDF("key"), attributes_df, ["key"])
    partition_stats = collect_tuples(
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum("id"))
    )
    _, sizes, totals = zip(*partition_stats)
    assert (sum(sizes), sum(totals)) == (copies * 30_000, copies * sum(range(30_000)))
    assert max(sizes) < 0.1 * sum(sizes)


def test_dedup_reduces_rows_before_shuffle(spark, plan_of):
    df = make_skewed_df(spark)
    assert "partial_min" in plan_of(dedup.keep_first(df, ["key"], ["id"]))
    sample_df = dedup.first_duplicate_rows(df, ["key"], ["id"], 5)
    assert re.search("WindowGroupLimit.*Partial", plan_of(sample_df))


def test_blocks_are_balanced_for_skewed_positions(spark):
    blocks_df = ordering.with_blocks(spark.range(20_000), F.col("id") ** 4, blocks=20)
    sizes = [
        size for _, size in collect_tuples(blocks_df.groupBy(ordering.BLOCK).count())
    ]
    assert len(sizes) == 20 and max(sizes) <= 1_250


def test_block_subtotals_are_not_broadcast(spark, plan_of):
    df = ordering.with_blocks(make_skewed_df(spark), F.col("id"), blocks=30)
    counts_df = ordering.with_running_aggregates(
        df, ["key"], ["id"], n=ordering.running_sum(F.lit(1))
    )
    hot_key_df = counts_df.where("key = 'hot'").agg(F.max("n"))
    assert collect_tuples(hot_key_df) == [(9_999,)]
    assert "Broadcast" not in plan_of(hot_key_df)


def test_weighted_order_extract_avoids_fan_out_on_hot_key(spark):
    feed_df = make_feed_df(
        spark, *({"manufacturing_costs": cost} for cost in range(300))
    )
    weighted_df = extracts.folded_purchase_orders(
        feed_df, make_register_df(spark, *[{}] * 200)
    )
    assert (
        collect_tuples(weighted_df, "manufacturing_costs", extracts.ROW_WEIGHT)
        == [(0, 300)] * 200
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dirs, plan_of):
    inputs = Inputs(spark, str(data_dirs["small"]))
    products_plan = plan_of(extracts.products(inputs.feed()), "formatted")
    assert (
        "ReadSchema: struct<row_seq:bigint,sku_id:string,product_type:string>"
        in products_plan
    )
    assert "IsNotNull(order_id)" in plan_of(
        extracts.shipments(inputs.feed()), "formatted"
    )
    filtered_df = inputs.stored("demand").where(
        DateRanges([(0, 0), (18_000, 18_001)]).covers("date")
    )
    assert "GreaterThanOrEqual(date,2019-04-14)" in plan_of(filtered_df, "formatted")


def test_orders_without_hot_keys_use_single_shuffle_join(tuned, plan_of):
    spark = tuned(LARGE_SCALE_CONF)
    orders = [{"po_id": f"P{number}"} for number in range(50)]
    joined_df = extracts.purchase_orders(
        make_feed_df(spark, *orders), make_register_df(spark, *orders)
    )
    assert plan_of(joined_df).count("Exchange") == 2


def test_paths_through_hub_are_distributed_across_partitions(tuned):
    spokes_df = tuned({**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": False}).range(
        1, 301
    )
    inbound_df = spokes_df.selectExpr("id AS source", "0L AS target", "1D AS cost")
    edges_df = inbound_df.union(inbound_df.select("target", "source", "cost"))
    paths_df = graph._extend_paths(inbound_df, graph._build_hop_table(edges_df))
    sizes = [
        size
        for _, size in collect_tuples(paths_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(sizes) == 300 * 299 and max(sizes) < 0.25 * sum(sizes)
