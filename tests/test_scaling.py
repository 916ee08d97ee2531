"""Tests for physical plan properties that affect performance on large and skewed data."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from listenlake import tables
from listenlake.catalog import discover_queries
from listenlake.operators.joins import join_dimension
from listenlake.operators.periods import Period, with_local_time
from listenlake.reports import queries as reports
from listenlake.sources import queries as sources
from tests.builders import make_df, raw_play

QUERIES = discover_queries()
REPORTS = [
    name for name, query in QUERIES.items() if query.__module__ == reports.__name__
]


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})

    def explain(df, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(spark, messy_dir, plan, name):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", plan(QUERIES[name](spark, messy_dir))
    )


def test_period_query_uses_predicate_pushdown_and_column_pruning(
    spark, messy_dir, plan
):
    plan_text = plan(reports.period_daily(spark, messy_dir))
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(played_at.*LessThan\(played_at", plan_text
    )
    assert (
        "ReadSchema: struct<played_at:timestamp,track:struct<name:string>>" in plan_text
    )


def test_loads_and_period_filters_prune_month_partitions(spark, warehouse, plan):
    plays = [raw_play("2024-01-15"), raw_play("2024-02-15")]
    warehouse.append(tables.RAW_PLAYS, make_df(spark, tables.RAW_PLAYS, plays))
    day = date(2024, 2, 15)
    for df in (
        warehouse.unseen(tables.RAW_PLAYS, make_df(spark, tables.RAW_PLAYS, plays[1:])),
        with_local_time(warehouse.read(tables.RAW_PLAYS), "UTC", Period(day, day)),
    ):
        plan_text = plan(df)
        assert re.search(r"PartitionFilters: \[[^]]*2024-02-01", plan_text)
        assert re.search(r"PushedFilters: \[[^]]*event_date", plan_text)


@pytest.mark.parametrize("name", ["top_tracks_all_time", "recent_plays", "latest_runs"])
def test_top_k_queries_apply_partial_limit_before_shuffle(spark, messy_dir, plan, name):
    assert re.search(
        r"WindowGroupLimit .*, Partial", plan(QUERIES[name](spark, messy_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        sources.read_play_pages,
        sources.normalize_scrobbles,
        sources.match_artist_info,
    ],
)
def test_each_json_body_is_parsed_once(spark, messy_dir, plan, query):
    # Check the optimized plan because the physical plan omits an aggregate's result expressions.
    optimized_plan, _ = plan(query(spark, messy_dir), "cost").split(
        "== Physical Plan =="
    )
    assert optimized_plan.count("parseJson") == 1
    assert optimized_plan.count("from_json") <= 1


def test_export_is_parsed_once_for_fields_and_once_for_payloads(spark, messy_dir, plan):
    plan_text = plan(sources.normalize_export(spark, messy_dir), "cost")
    optimized_plan, _ = plan_text.split("== Physical Plan ==")
    assert optimized_plan.count("from_json") == 2
    # Only non-array bodies are parsed in full, to determine the reject reason.
    assert optimized_plan.count("parseJson") == 1


def test_skew_join_applies_between_aggregations_on_join_key(spark, configure, plan):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    ids = spark.range(90_000, numPartitions=8)
    facts = ids.selectExpr("id", "if(id % 3 = 0, 0, id % 5000) AS key")
    totals = facts.groupBy("key").count()
    result = (
        join_dimension(facts, totals, "key")
        .groupBy("key")
        .agg(F.sum("id"), F.max("count"))
    )
    result.collect()
    assert "skew=true" in plan(result)


def test_join_dimension_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        join_dimension(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")
