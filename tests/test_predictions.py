"""Tests for the classifiers and load forecast, covering holdout accuracy and data leakage."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import numpy as np
from pyspark.sql.functions import concat, lit

from flowgauge.models.attacks import attack_minute_scores
from flowgauge.models.forecast import subnet_load_forecast
from flowgauge.models.port_blind import port_blind_services
from flowgauge.models.roles import host_roles
from flowgauge.plans import learning
from flowgauge.plans.definitions import load_sql_definition
from flowgauge.sources.tables import read_records, read_table
from tests.building import INNER, NOON, OUTER, flow, make_records_df, table
from tests.comparing import assert_tables_equal, to_sorted_rows, run_sql

SECONDS_PER_DAY = 86400


def test_attack_classifier_auc_on_holdout_day(spark, site_tables):
    rows = to_sorted_rows(
        learning.attack_minute_classifier(spark, site_tables).select("label", "score")
    )
    attack_scores = np.array([score for label, score in rows if label])
    benign_scores = np.array([score for label, score in rows if not label])
    assert all(0 <= score <= 1 for _, score in rows)
    assert (np.sign(attack_scores[:, None] - benign_scores).mean() + 1) / 2 > 0.8


def test_overlapping_and_open_incidents_label_each_minute_once(spark, awkward_tables):
    labelled_df = learning.attack_minute_classifier(spark, awkward_tables).drop("score")
    assert_tables_equal(
        labelled_df,
        run_sql(load_sql_definition("attack_minute_labels"), awkward_tables),
    )


def test_attack_scores_are_independent_of_ip_addresses_and_row_order(
    spark, awkward_tables
):
    flows_df = read_records(spark, awkward_tables)
    incidents_df = read_table(spark, awkward_tables, "incidents")

    def prefix_ips(df, *columns):
        return df.withColumns({name: concat(lit("x"), name) for name in columns})

    scores_df = attack_minute_scores(flows_df, incidents_df, learning.TEST_DAY)
    shuffled_df = prefix_ips(flows_df, "src_ip", "dst_ip").repartition(3)
    rescored_df = attack_minute_scores(
        shuffled_df, prefix_ips(incidents_df, "host_ip"), learning.TEST_DAY
    )
    assert_tables_equal(rescored_df, prefix_ips(scores_df, "keyIp"))


def test_future_incidents_do_not_leak_into_attack_model_training(spark):
    incident = {
        "incident_id": 1,
        "host_ip": OUTER,
        "begin_ts": NOON + timedelta(days=1, seconds=30),
    }
    flows_df = make_records_df(spark, [flow(), flow(at=SECONDS_PER_DAY)])
    incidents_df = table(spark, "incidents", [incident])
    scores_df = attack_minute_scores(flows_df, incidents_df, learning.TEST_DAY)
    assert to_sorted_rows(scores_df.drop("tstamp")) == [
        (INNER, False, 0.0),
        (OUTER, True, 0.0),
    ]


def test_role_classifier_accuracy_on_holdout_hosts(spark, site_tables):
    rows = to_sorted_rows(learning.host_role_classifier(spark, site_tables))
    assert all(predicted for *_, predicted in rows)
    assert all(label is None or host[-1] in "037" for host, label, _ in rows)
    assert np.mean([label == predicted for _, label, predicted in rows if label]) > 0.7


def test_role_classifier_predicts_only_training_labels(spark):
    port_by_host = {
        "10.59.67.1": "53",
        "10.59.67.2": "443",
        "10.59.67.3": "53",
        "10.59.67.4": "443",
    }
    flows_df = make_records_df(
        spark,
        (flow(host, src_port=port, bytes=None) for host, port in port_by_host.items()),
    )

    def get_predictions(roles):
        role_rows = (
            {"host_ip": host, "host_role": role}
            for host, role in zip(port_by_host, roles)
        )
        return to_sorted_rows(
            host_roles(flows_df, table(spark, "host_roles", role_rows))
        )[-2:]

    assert get_predictions(["dns", "web", "secret"]) == [
        ("10.59.67.3", "secret", "dns"),
        ("10.59.67.4", None, "web"),
    ]
    assert [row[2] for row in get_predictions(["dns", None, "secret"])] == [
        "dns",
        "dns",
    ]
    assert [row[2] for row in get_predictions([None, None, "secret"])] == [None, None]


def test_service_classifier_beats_majority_class_baseline(spark, site_tables):
    rows = to_sorted_rows(learning.port_blind_service_classifier(spark, site_tables))
    majority_count = max(Counter(service for _, service, _ in rows).values())
    assert sum(
        service == predicted for _, service, predicted in rows
    ) > majority_count + 0.08 * len(rows)
    assert len({record_id for record_id, *_ in rows}) == len(rows)


def test_service_on_nonstandard_port_is_classified_by_flow_features(spark):
    dns_fields = {"protocol": None, "packets": 1, "bytes": 80}
    training_flows = [flow(dst_port="53", **dns_fields)] * 20 + [
        flow(dst_port="443")
    ] * 30
    holdout_flows = [
        flow(at=SECONDS_PER_DAY, dst_port="443", **dns_fields),
        flow(at=SECONDS_PER_DAY, dst_port="22", protocol="GRE", bytes=2**62),
        flow(at=SECONDS_PER_DAY, dst_port="0443"),
        flow(at=SECONDS_PER_DAY, packets=None),
    ]
    predictions_df = port_blind_services(
        make_records_df(spark, training_flows + holdout_flows), learning.TEST_DAY
    )
    assert to_sorted_rows(predictions_df) == [(50, "web", "dns"), (51, "remote", "web")]
    untrained_predictions_df = port_blind_services(
        make_records_df(spark, holdout_flows), learning.TEST_DAY
    )
    assert to_sorted_rows(untrained_predictions_df) == [
        (0, "web", None),
        (1, "remote", None),
    ]


def test_forecast_beats_constant_baseline(spark, site_tables):
    rows = to_sorted_rows(learning.subnet_load_forecast(spark, site_tables))
    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    assert set(Counter(subnet for subnet, *_ in rows).values()) == {24}
    assert predicted.min() >= 0
    assert (
        np.square(actual - predicted).sum() < 0.95 * np.square(actual - baseline).sum()
    )


def test_forecast_uses_only_completed_hours(spark):
    history = [flow(at=3600 * hour) for hour in range(-37, 36)] + [
        flow("1.59.67.1", at=SECONDS_PER_DAY)
    ]
    burst = [flow(at=SECONDS_PER_DAY)] * 50
    steady_forecast, burst_forecast = (
        sorted(
            to_sorted_rows(
                subnet_load_forecast(make_records_df(spark, rows), learning.TEST_DAY)
            )
        )
        for rows in (history, history + burst)
    )
    assert [row[2:4] for row in burst_forecast] == [(1, 1.0)] * 12 + [(51, 1.0)] + [
        (1, 1.0)
    ] * 11
    assert [row[4] for row in burst_forecast[:13]] == [
        row[4] for row in steady_forecast[:13]
    ]
    assert burst_forecast[13][4] > steady_forecast[13][4]
