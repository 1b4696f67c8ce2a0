"""Scalability tests: shuffle counts, scan pruning and hot key salting."""

from __future__ import annotations

import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from flowgauge import storage
from flowgauge.operators import skew
from flowgauge.operators.features import host_minute_features
from flowgauge.operators.networks import network_traffic_matrix
from flowgauge.operators.parsing import parse_flows
from flowgauge.plans import ledger, security, traffic
from flowgauge.plans.definitions import load_sql_definition
from flowgauge.sources.tables import read_records, read_table
from tests.comparing import assert_tables_equal, run_sql

# The JVM interprets any method larger than this instead of JIT-compiling it.
HUGE_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a physical plan as text, with AQE and auto-broadcast off."""

    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_feature_job_tokenizes_each_line_once_and_shuffles_once(
    spark, awkward_tables, plan_of
):
    flows_df = parse_flows(read_table(spark, awkward_tables, "flow_lines"))
    features_df = host_minute_features(flows_df)
    plan = plan_of(features_df)
    assert (plan.count("Exchange"), plan.count("regexp_extract_all")) == (1, 1)
    assert (
        "partial_count" in plan and "Python" not in plan and "SortAggregate" not in plan
    )
    for df in (flows_df, features_df):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert max(map(int, method_sizes)) < HUGE_METHOD_BYTES


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_tables, plan_of
):
    plan = plan_of(security.scan_detection(spark, awkward_tables), "formatted")
    assert "EqualTo(protocol,TCP)" in re.search(r"PushedFilters: .*", plan)[0]
    assert "bytes" not in re.search(r"ReadSchema: .*", plan)[0]


def test_top_talkers_applies_limit_before_shuffle_and_scans_once(
    spark, awkward_tables, plan_of
):
    plan = plan_of(traffic.top_talkers(spark, awkward_tables))
    assert (
        re.search(r"WindowGroupLimit .* Partial", plan) and plan.count("FileScan") == 1
    )


@pytest.mark.parametrize("plan", [ledger.unprocessed_lines, ledger.committed_features])
def test_ledger_joins_never_shuffle_by_filename_alone(
    spark, awkward_tables, plan_of, monkeypatch, plan
):
    broadcast_df = plan(spark, awkward_tables)
    assert "hashpartitioning" not in plan_of(broadcast_df)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 4)
    salted_df = plan(spark, awkward_tables)
    assert re.search(r"hashpartitioning\(filename#\d+, salt#", plan_of(salted_df))
    assert_tables_equal(salted_df, broadcast_df)


def test_salted_join_spreads_hot_key_across_partitions_without_losing_rows(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 100)
    skewed_df = spark.range(9000).withColumn(
        "key", when(col("id") < 6000, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(8000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = skew.salted_join(skewed_df, lookup_df, ["key"], ["id"], how="left")
    assert_tables_equal(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2500
    )


def test_cumulative_count_carries_across_buckets(spark):
    values = [0.0, 1e-9, 0.5, *map(float, range(1000, 1040)), 1e18, 1e300]
    histogram_df = spark.createDataFrame(
        enumerate(values, 1), "rows bigint, value double"
    )
    cumulative_rows = (
        skew.with_cumulative_count(histogram_df, (), "value", "rows")
        .orderBy("value")
        .collect()
    )
    assert [row.running for row in cumulative_rows] == list(
        accumulate(range(1, len(values) + 1))
    )
    assert {row.overall for row in cumulative_rows} == {cumulative_rows[-1].running}


def test_traffic_matrix_matches_sql_when_networks_exceed_broadcast_limit(
    spark, awkward_tables
):
    networks_df = read_table(spark, awkward_tables, "networks")
    matrix_df = network_traffic_matrix(
        read_records(spark, awkward_tables), networks_df, 0
    )
    assert_tables_equal(
        matrix_df,
        run_sql(load_sql_definition("network_traffic_matrix"), awkward_tables),
    )


def test_scratch_space_deletes_only_its_own_temp_tables(spark, tmp_path):
    existing_df = storage.write_table(spark.range(1))
    with pytest.raises(InterruptedError), storage.scratch_space(spark):
        temp_df = storage.write_table(spark.range(2))
        result_df = storage.write_table(temp_df, str(tmp_path / "result"))
        raise InterruptedError
    assert not any(storage.exists(spark, path) for path in temp_df.inputFiles())
    assert (existing_df.count(), result_df.count()) == (1, 2)
    assert storage.new_work_dir(spark, "job").startswith(
        f"{storage.get_shared_root(spark)}/job-"
    )


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_session_requires_shared_checkpoint_dir():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert storage.new_work_dir(configured_session, "job").startswith(
        "hdfs:///shared/job-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.new_work_dir(make_stub_session("yarn", {}), "job")


def test_local_session_reuses_its_shared_root():
    session = make_stub_session("local[2]", {})
    assert storage.get_shared_root(session) == storage.get_shared_root(session)
