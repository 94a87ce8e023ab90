"""Tests for the CLI and its configuration file."""

from datetime import date

import pytest

from starloom.cli import main
from starloom.config import ConfigError, read_config
from tests.shop import item


@pytest.fixture
def config_file(tmp_path):
    def write_config(config_text: str) -> str:
        (tmp_path / "starloom.toml").write_text(config_text)
        return str(tmp_path / "starloom.toml")

    return write_config


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    applied_settings = {}

    def start_session(settings):
        applied_settings.update(settings)
        for name, value in settings.items():
            spark.conf.set(name, value)
        return spark

    monkeypatch.setattr("starloom.cli.start_session", start_session)
    yield
    for name in applied_settings:
        spark.conf.unset(name)


def test_reads_secrets_from_environment(spark, config_file, monkeypatch):
    config_text = """
        [database]
        url = "jdbc:sqlserver://source.example"
        properties = {user = "loader"}
        secrets = {password = "MADE_UP_PASSWORD"}
        tables = {order_ct = "cdc.sales_Order_CT"}
    """
    database = read_config(config_file(config_text)).database
    with pytest.raises(ConfigError, match="MADE_UP_PASSWORD"):
        database.connect(spark)
    # These are dummy credentials.
    monkeypatch.setenv("MADE_UP_PASSWORD", "made-up")
    source = database.connect(spark)
    assert source.properties == {"user": "loader", "password": "made-up"}
    assert (source.tables["order_ct"], len(source.tables)) == ("cdc.sales_Order_CT", 5)
