"""Tests for physical plan properties that matter at scale but do not affect results on small data."""

from __future__ import annotations

import io
import uuid
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from carestrata import catalog
from carestrata.operators.relational import (
    aggregate,
    lookup,
    lookup_unskewed,
    project,
    repartition_small_scan,
)
from carestrata.reports import pages
from carestrata.session import settings
from carestrata.sources.feed import Feed
from carestrata.sources.folders import list_folder
from tests.builders import write_landing_files

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.fixture
def tables(spark, sample_feed):
    """Build the datasets without the initial repartition, as for a large feed."""
    return catalog.build_datasets(
        {"silver_entries": Feed(spark, sample_feed).table("bundle_entries")}
    )


def test_repartitions_only_scans_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_scan(spark.range(0, 99, 1, 1), "id").rdd.getNumPartitions()
        == cores
    )
    assert "Exchange" not in get_query_plan(
        repartition_small_scan(spark.range(0, 99, 1, cores), "id")
    )


def test_unpacking_files_does_not_shuffle_and_parses_once(spark, sample_feed):
    plan = get_query_plan(
        catalog.build_datasets(
            {"files": Feed(spark, sample_feed).table("bundle_files")}
        )["silver_entries"]
    )
    assert "Exchange" not in plan
    assert plan.count("from_json") == 1


def test_filters_are_pushed_down_without_reparsing_json(tables):
    plan = get_query_plan(pages.vital_trend(tables))
    assert "EqualTo(resource_type,Observation)" in plan
    assert "ReadSchema: struct<resource_type:string,resource:string>" in plan
    assert plan.count("from_json") == 1


def test_multiple_record_types_share_one_scan(tables):
    plan = get_query_plan(pages.top_treatments(tables))
    assert plan.count("ReadSchema") == 1
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["quarantine", "gold_fact_encounter"])
def test_joins_do_not_require_broadcast_or_nested_loop(spark, tables, name):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = get_query_plan(tables[name])
    assert not any(
        operator in plan for operator in ("Broadcast", "Cartesian", "Python")
    )


def test_large_folder_listing_is_not_broadcast(spark, tmp_path):
    listing_df = list_folder(
        spark,
        write_landing_files(tmp_path, {f"{uuid.uuid4()}.json": "" for _ in range(500)}),
    ).files
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert "Broadcast" not in get_query_plan(
            lookup(spark.range(10**9), listing_df, file_name="id")
        )


def test_unskewed_lookup_reuses_existing_partitioning(spark):
    counts_df = aggregate(
        project(spark.range(1000), key="string(id % 99)"), "key", n="count(*)"
    )
    totals_df = aggregate(
        project(spark.range(500), "id", key="string(id % 77)"), "key", total="sum(id)"
    )
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        assert (
            get_query_plan(lookup_unskewed(counts_df, totals_df, key="key")).count(
                "hashpartitioning"
            )
            == 2
        )


@pytest.mark.parametrize("key_type", ["string", "bigint"])
@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_against_aggregate_uses_skew_join(spark, how, key_type):
    skewed_df = project(
        spark.range(0, 60_000, 1, 12),
        key=f"{key_type}(if(id % 3 = 0, -1, id))",
        payload="md5(string(id))",
    )
    lookup_df = aggregate(
        project(spark.range(1000), key=f"{key_type}(id % 1000)"), "key", n="count(*)"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_AUTO_BROADCAST_CONF | skew_conf):
        result_df = aggregate(
            lookup(skewed_df, lookup_df, how, key="key"), greatest="max(struct(*))"
        )
        result_df.collect()
    assert "skew=true" in get_query_plan(result_df)
