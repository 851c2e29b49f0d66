"""Tests for physical plan properties that affect performance at scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from plantlake import mappings
from plantlake.jobs.diagrams import publish_diagrams
from plantlake.jobs.event_store import delete_events
from plantlake.jobs.hierarchy import read_asset_records
from plantlake.jobs.plant_log import load_events
from plantlake.operators.events import build_events
from plantlake.operators.latest import get_current_rows
from plantlake.operators.linking import link_single_asset, build_name_lookup
from plantlake.operators.merge import plan_upsert
from plantlake.operators.records import is_accepted
from plantlake.operators.sequences import with_previous
from plantlake.operators.spelling import find_one_edit_matches
from plantlake.sources.files import read_candidates
from plantlake.sources.raw import read_current, read_string_fields
from plantlake.staging import stage
from plantlake.tables import ASSETS, CLEAN_EVENTS, RAW_ROWS
from tests.lakes import asset

# Make Spark plan small inputs as if they were large tables.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan(capsys, settings):
    def get_physical_plan(df):
        with settings({"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


def test_table_watermark_and_data_set_filters_are_pushed_down(awkward_lake, plan):
    raw_plan = plan(read_current(awkward_lake, mappings.LOG_ENTRIES, newer_than=5))
    assert (
        "EqualTo(raw_table,log-entry)" in raw_plan
        and "GreaterThan(last_updated_time,5)" in raw_plan
    )
    files_plan = plan(read_candidates(awkward_lake))
    assert (
        "EqualTo(data_set_id,3)" in files_plan
        and "EqualTo(mime_type,application/pdf)" in files_plan
    )


def test_name_lookup_prunes_large_columns(awkward_lake, plan):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", plan(build_name_lookup(awkward_lake.read(ASSETS)))
    )
    assert "metadata" not in read_schema and "description" not in read_schema


def test_deduplication_uses_partial_aggregation_before_single_shuffle(
    awkward_lake, plan
):
    post_shuffle, pre_shuffle = plan(
        get_current_rows(awkward_lake.read(RAW_ROWS))
    ).split("Exchange")
    assert "partial_max_by" in pre_shuffle and "Window" not in post_shuffle


def test_filters_do_not_reparse_payloads(awkward_lake, plan):
    df = read_string_fields(
        awkward_lake, mappings.FEED_ITEMS, link="link", title="title"
    )
    plan_text = plan(df.filter("link > title AND title != ''"))
    (parse_node,) = (node for node in plan_text.splitlines() if "from_json" in node)
    assert parse_node.count("from_json(StructField") == 1


def test_work_orders_are_scanned_and_parsed_once_for_all_events(awkward_lake, plan):
    orders_df = read_current(awkward_lake, mappings.WORKORDERS)
    lookup = build_name_lookup(awkward_lake.read(ASSETS))
    plan_text = plan(
        build_events(orders_df, mappings.WORKORDER_MAPPINGS, lookup).filter(
            is_accepted()
        )
    )
    assert plan_text.count("raw_rows.parquet") == 1
    assert plan_text.count("regexp_replace(payload") == 1


def test_asset_tables_are_read_in_single_scan(awkward_lake, plan):
    assert plan(read_asset_records(awkward_lake)).count("raw_rows.parquet") == 1


def test_reading_modified_table_needs_no_shuffle_or_join(awkward_lake, plan, settings):
    with settings(LARGE_TABLE_CONF):
        load_events(awkward_lake)
        delete_events(awkward_lake, "sap.wo")
        plan_text = plan(awkward_lake.read(CLEAN_EVENTS))
    assert "Exchange" not in plan_text and "Join" not in plan_text


def test_publishing_shuffles_images_twice_and_never_shuffles_source_documents(
    awkward_lake, settings
):
    def find_binary_shuffles(node):
        """Yield the plan subtree, as text, of each shuffle that includes binary columns."""
        if node.nodeName() == "Exchange" and "binary" in node.schema().simpleString():
            yield node.toString()
        for index in range(node.children().size()):
            yield from find_binary_shuffles(node.children().apply(index))

    def parquet_spy(writer, *args, **kwargs):
        root = writer._df._jdf.queryExecution().executedPlan()
        is_adaptive = root.nodeName() == "AdaptiveSparkPlan"
        shuffles.extend(
            find_binary_shuffles(root.executedPlan() if is_adaptive else root)
        )
        original_parquet(writer, *args, **kwargs)

    shuffles = []
    original_parquet = DataFrameWriter.parquet
    full_paths_conf = {"spark.sql.maxMetadataStringLength": "2000"}
    with settings(LARGE_TABLE_CONF | full_paths_conf), patch.object(
        DataFrameWriter, "parquet", parquet_spy
    ):
        publish_diagrams(awkward_lake)
    assert len(shuffles) == 2 and not any(
        "stored_files" in shuffle for shuffle in shuffles
    )


def test_asset_linking_uses_skew_join_when_broadcast_is_disabled(
    spark, awkward_lake, plan, settings
):
    df = spark.range(300_000, numPartitions=8).withColumn(
        "reference", expr("if(id % 3 = 0, 'P-1', concat('unknown-', id % 1000))")
    )
    with settings(LARGE_TABLE_CONF):
        linked_df = link_single_asset(
            df, build_name_lookup(awkward_lake.read(ASSETS)), col("reference")
        )
        counts_df = linked_df.groupBy("reference").agg(count("asset_id"), F.max("id"))
        assert sum(row[1] for row in counts_df.collect()) == 100_000
        assert "skew=true" in plan(counts_df)


def test_with_previous_spreads_hot_key_across_partitions(spark, settings):
    df = spark.range(90_000).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "id AS time"
    )
    with settings(LARGE_TABLE_CONF):
        lagged_df = with_previous(df, ["key"], ["time"], ["time"])
        with_partition_df = lagged_df.withColumn("task", spark_partition_id())
        tasks = (
            with_partition_df.groupBy("task")
            .agg(count("previous").alias("hot"))
            .collect()
        )
    assert sum(task.hot for task in tasks) == 29_999
    assert max(task.hot for task in tasks) < 12_000


def test_small_upsert_shuffles_only_matched_target_rows(spark, plan):
    target_df = spark.range(10**10).selectExpr("string(id) AS name", "id AS value")
    source_df = stage(
        spark.range(5).selectExpr("string(id) AS name", "0L AS value")
    ).rows
    _, join_inputs = plan(plan_upsert(target_df, source_df, ["name"])).split(
        "LeftSemi, BuildRight"
    )
    assert "Range" in join_inputs and "Exchange hashpartitioning" not in join_inputs


def test_one_edit_matching_broadcasts_only_lengths(spark, lake_of, plan):
    lake = lake_of(
        assets=[asset(asset_id, f"PUMP-{asset_id}") for asset_id in range(10)]
    )
    texts_df = stage(spark.range(10).selectExpr("concat('PUMP', id) AS text")).rows
    matches_df = find_one_edit_matches(texts_df, build_name_lookup(lake.read(ASSETS)))
    assert {row.text: row.asset_id for row in matches_df.collect()} == {
        f"PUMP{n}": n for n in range(10)
    }
    joins = [
        node for node in plan(matches_df).splitlines() if "BroadcastHashJoin" in node
    ]
    assert all("length#" in join for join in joins)
