"""Test behaviour at cluster scale: query plans, data skew, checkpoints and fault tolerance."""

import inspect
import re
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, repeat, spark_partition_id

from tests.support import create_points_df, assert_same_table
from touchline import runtime
from touchline.cli import all_jobs
from touchline.operators import joins, kmeans, profiling
from touchline.plans import (
    agents,
    careers,
    citizenship,
    flows,
    teammates,
    transfer_features,
)
from touchline.plans.model_tables import TIERS, load_model_tables
from touchline.sources import scratch
from touchline.sources.keyed_tables import KeyedTable

REPORTS = {
    name: job
    for name, job in all_jobs().items()
    if inspect.getmodule(job)
    in (agents, citizenship, flows, teammates, transfer_features)
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def no_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled, as if every table were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_only_equi_joins_and_no_python_udfs(
    no_broadcasts, tiny, plan_of, name
):
    plan = plan_of(REPORTS[name](no_broadcasts, tiny))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InArrow", plan)


def test_transfer_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small, plan_of
):
    plan = plan_of(flows.league_flows(spark, small))
    assert "GreaterThan(transfer_date,2011-01-31)" in plan
    assert "struct<transfer_date:string,from_team_id:bigint,to_team_id:bigint>" in plan


def test_career_features_shuffle_each_table_once_and_limit_transfers_before_shuffle(
    no_broadcasts, tiny, plan_of
):
    tables = load_model_tables(no_broadcasts, tiny, TIERS, TIERS.tables)
    plan = plan_of(careers.build_career_features(tables))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == len(tables)
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], [(0, 0, 0, None), (0, 0, 0, 0), (0, 0, 0, None), (0, 0, 0, None)]),
        (
            [(None,) * 4],
            [(1, 1, 0, None), (1, 1, 0, 0), (1, 1, 0, None), (1, 1, 0, None)],
        ),
        (
            [(1, "né", 0.5, True), (1, "né", 0.5, True), (None, "", np.nan, False)],
            [(3, 1, 1, None), (3, 0, 2, 4), (3, 1, 1, None), (3, 0, 2, None)],
        ),
    ],
)
def test_profile_columns_covers_all_columns_without_join(
    spark, plan_of, values, expected
):
    df = runtime.create_local_df(
        spark, values, "id int, position string, `a.b` double, ok boolean"
    )
    profile_df = profiling.profile_columns(df)
    assert profile_df.columns == [
        "column_name",
        "n_rows",
        "n_missing",
        "n_distinct",
        "n_chars",
    ]
    assert {row[0]: row[1:] for row in profile_df.collect()} == dict(
        zip(df.columns, expected)
    )
    assert not re.search("Join|Broadcast", plan_of(profile_df))


def test_keyed_read_semi_joins_small_batch_before_shuffle(spark, tmp_path, plan_of):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    for version in range(2):
        table.upsert(spark.range(9), version)
    top_down_plan = plan_of(table.read(keys_of=spark.range(2)))
    assert (
        top_down_plan.index("Window")
        < top_down_plan.index("- Exchange")
        < top_down_plan.index("LeftSemi")
    )


@pytest.mark.parametrize(
    "nesting", ["{}", "array({})", "struct(binary({}))", "map(1, {})"]
)
def test_try_broadcast_rejects_oversized_rows_before_collecting(
    spark, monkeypatch, nesting
):
    wide_df = spark.range(40).selectExpr(
        nesting.format("repeat(string(id), 1000000)") + " AS value"
    )
    original_to_arrow = type(wide_df).toArrow
    collected_tables = []

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(wide_df), "toArrow", spy_to_arrow)
    assert runtime.try_broadcast(wide_df) is None
    assert 0 < sum(table.nbytes for table in collected_tables) < 10_000


@pytest.mark.parametrize(("n_rows", "width"), [(0, 1), (3, 1), (3, 1000)])
def test_try_broadcast_preserves_schema_and_rows(spark, n_rows, width):
    df = spark.range(n_rows).selectExpr(
        "nullif(id, 0) AS `a.b`",
        f"repeat(string(nullif(id, 0)), {width}) AS size",
        "IF(id > 0, array(struct(id)), NULL) AS row",
    )
    broadcast_df = runtime.try_broadcast(df)
    assert broadcast_df.schema == df.schema and broadcast_df.collect() == df.collect()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_spreads_hot_key_across_partitions(no_broadcasts, how):
    join_key = expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN id END")
    facts_df = no_broadcasts.range(0, 90_000, numPartitions=9).withColumn(
        "key", join_key
    )
    lookup_df = no_broadcasts.range(40_000).selectExpr("id DIV 2 AS key", "id AS value")
    joined_df = joins.skew_aware_join(facts_df, lookup_df, "key", how)
    assert_same_table(joined_df, facts_df.join(lookup_df, "key", how))
    partition_counts_df = joined_df.groupBy(spark_partition_id(), "key").count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 7000


def test_only_small_tables_are_broadcast(no_broadcasts, plan_of):
    facts_df = no_broadcasts.range(10)
    wide_df = facts_df.withColumn(
        "text", repeat(lit("x"), runtime.MAX_BROADCAST_BYTES // 9)
    )
    long_df = no_broadcasts.range(runtime.MAX_BROADCAST_ROWS + 1)
    plans = [
        plan_of(facts_df.join(runtime.broadcast_if_small(df), "id"))
        for df in (facts_df, wide_df, long_df)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False, False]


def test_scratch_tables_are_deleted_on_exit_and_checkpoints_remain(spark):
    original_setting = spark.conf.get(scratch.SHUFFLE_CLEANUP_KEY)
    with scratch.scratch_tables(spark) as tables:
        saved_df = tables.save(spark.range(100).groupBy(expr("id % 2 AS odd")).count())
        scratch_dir = Path(saved_df.inputFiles()[0].removeprefix("file://")).parents[1]
        checkpointed_df = scratch.checkpoint_and_release_shuffle(saved_df)
        assert scratch_dir.is_dir()
    assert not scratch_dir.exists() and scratch_dir.parent.is_dir()
    assert sorted(checkpointed_df.collect()) == [(0, 50), (1, 50)]
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_KEY) == original_setting


def fake_session(
    master: str, configured_dir: str | None, recorded_dirs: list[str]
) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_non_local_master_requires_checkpoint_dir():
    recorded_dirs = []
    assert (
        runtime.get_shared_folder(
            fake_session("yarn", "hdfs:///scratch", recorded_dirs)
        )
        == recorded_dirs[0]
    )
    assert Path(
        runtime.get_shared_folder(fake_session("local[2]", None, recorded_dirs))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(fake_session("yarn", None, recorded_dirs))


def test_kmeans_result_is_unchanged_by_cache_eviction(spark):
    points = create_points_df(spark, np.random.default_rng(0).normal(size=(300, 2)))
    baseline_run = kmeans.kmeans(points, 3, max_iterations=4)
    run = kmeans.KMeansRun(baseline_run.steps[:1], max_iterations=4)
    with kmeans.packed(points) as cached_points:
        cached_points.iterate([run], on_step=lambda _: spark.catalog.clearCache())
    assert np.allclose(run.centres, baseline_run.centres, rtol=0, atol=1e-12)


def test_retried_tasks_give_same_results_without_package_installed(tmp_path):
    script = Path(__file__).with_name("flaky_cluster.py")
    process = subprocess.run(
        [sys.executable, script], cwd=tmp_path, capture_output=True, timeout=300
    )
    assert process.returncode == 0, process.stderr.decode()[-3000:]
