"""Plans for feature statistics and machine learning on traffic data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flowgauge.models import (
    anomalies,
    attacks,
    clusters,
    distributions,
    forecast,
    neighbours,
    port_blind,
    roles,
)
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.sources.tables import read_features, read_records, read_table

# Default train/test split: models train on earlier data and are tested from this day onwards.
TEST_DAY = datetime(2024, 2, 28)


def feature_profile(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Profile the distribution of each feature for inner and outer hosts."""
    return distributions.feature_profile(read_features(spark, data_dir), site)


def feature_drift(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Measure day-over-day drift in each feature to detect when models go stale."""
    return distributions.feature_drift(read_features(spark, data_dir), site)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise rank correlations to identify redundant features."""
    return distributions.feature_correlations(read_features(spark, data_dir))


def feature_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five principal components of the features by explained variance."""
    return anomalies.principal_components(read_features(spark, data_dir))


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored host-minute by its deviation from normal traffic patterns."""
    return anomalies.anomaly_scores(read_features(spark, data_dir))


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored host-minute to one of eight behaviour clusters."""
    return clusters.behaviour_clusters(read_features(spark, data_dir))


def nearest_behaviour_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each host's five nearest neighbours in feature space."""
    profiles = neighbours.host_profiles(read_features(spark, data_dir))
    return neighbours.NeighbourSearch(proven=False).run(profiles)


def attack_minute_classifier(
    spark: SparkSession,
    data_dir: str,
    test_day: datetime = TEST_DAY,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Train an attack classifier on ticket labels and score host-minutes from ``test_day`` on."""
    tickets = read_table(spark, data_dir, "incidents")
    return attacks.attack_minute_scores(
        read_records(spark, data_dir), tickets, test_day, site
    )


def host_role_classifier(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Predict each monitored host's role from its traffic and a partially labelled inventory."""
    inventory = read_table(spark, data_dir, "host_roles")
    return roles.host_roles(read_records(spark, data_dir), inventory, site)


def port_blind_service_classifier(
    spark: SparkSession, data_dir: str, test_day: datetime = TEST_DAY
) -> DataFrame:
    """Predict a flow's service from size and timing to detect services on non-standard ports."""
    return port_blind.port_blind_services(read_records(spark, data_dir), test_day)


def subnet_load_forecast(
    spark: SparkSession,
    data_dir: str,
    test_day: datetime = TEST_DAY,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Forecast each monitored subnet's flows an hour ahead, back-tested on ``test_day``."""
    return forecast.subnet_load_forecast(
        read_records(spark, data_dir), test_day, site=site
    )
