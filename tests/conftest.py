import pytest

from carbonpanel.operators import bounded, skew
from carbonpanel.session import build_session
from carbonpanel.sinks import csv

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "carbonpanel-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # The tables are tiny, so the JVM's optimising compiler would cost more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session config for the current test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Force the large-table code paths on small inputs: many partitions, hot keys and no broadcast joins."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 4)
    monkeypatch.setattr(skew, "HOT_SHARE_OF_TASK", 0)
    monkeypatch.setattr(bounded, "SMALL_ROWS", 1)
    monkeypatch.setattr(csv, "UNSHUFFLED_ROWS", 1)
