"""Configuration for the warehouse location, the change data source, and Spark settings."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from starloom.functions.dates import (
    FIRST_DAY_SETTING,
    LAST_DAY_SETTING,
    OPEN_END_SETTING,
)
from starloom.model import FIRST_DAY, LAST_DAY, OPEN_END
from starloom.sources.database import CHANGE_TABLES, SourceDatabase
from starloom.warehouse.adoption import LegacyConfig
from starloom.warehouse.layout import WarehouseConfig


class ConfigError(ValueError):
    """Raised when the configuration is malformed or is missing a setting that a command requires."""


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC settings. `secrets` maps properties to environment variables to keep credentials out of the file."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    secrets: Mapping[str, str] = field(default_factory=dict)
    tables: Mapping[str, str] = field(default_factory=dict)
    connections: int = SourceDatabase.connections
    purge_step: int = SourceDatabase.purge_step

    def connect(self, spark: SparkSession) -> SourceDatabase:
        """Create a `SourceDatabase`, reading its secrets from the environment."""
        missing_env_vars = [
            env_var for env_var in self.secrets.values() if env_var not in os.environ
        ]
        if missing_env_vars:
            raise ConfigError(f"the environment lacks {', '.join(missing_env_vars)}")
        secrets = {name: os.environ[env_var] for name, env_var in self.secrets.items()}
        properties = {**self.properties, **secrets}
        tables = {**CHANGE_TABLES, **self.tables}
        return SourceDatabase(
            spark, self.url, properties, tables, self.connections, self.purge_step
        )


@dataclass(frozen=True)
class CalendarConfig:
    """The calendar's date range and the sentinel end date that marks a version as open."""

    first_day: date = FIRST_DAY
    last_day: date = LAST_DAY
    open_end: date = OPEN_END

    def __post_init__(self):
        are_dates = type(self.first_day) is type(self.last_day) is date and isinstance(
            self.open_end, date
        )
        if not are_dates or self.first_day > self.last_day:
            raise ConfigError(
                "the calendar needs dates without quotes, and first_day no later than last_day"
            )

    def as_settings(self) -> dict[str, str]:
        date_settings = {
            FIRST_DAY_SETTING: self.first_day,
            LAST_DAY_SETTING: self.last_day,
            OPEN_END_SETTING: self.open_end,
        }
        return {name: day.isoformat() for name, day in date_settings.items()}


@dataclass(frozen=True)
class Config:
    """Top-level configuration. The change source is either a data folder (`feeds`) or a `database`."""

    warehouse: WarehouseConfig | None = None
    feeds: str | None = None
    database: DatabaseConfig | None = None
    legacy: LegacyConfig | None = None
    calendar: CalendarConfig = CalendarConfig()
    spark: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.feeds and self.database:
            raise ConfigError("give either feeds or [database], not both")


_SECTIONS = {
    "warehouse": WarehouseConfig,
    "database": DatabaseConfig,
    "legacy": LegacyConfig,
    "calendar": CalendarConfig,
}


def read_config(path: str) -> Config:
    """Read a TOML file whose tables and keys map to the fields of `Config`. Unknown keys are rejected."""
    try:
        entries = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        for name, section_cls in _SECTIONS.items():
            if name in entries:
                entries[name] = section_cls(**entries[name])
        return Config(**entries)
    except (OSError, TypeError, ValueError) as error:
        raise ConfigError(f"{path}: {error}") from error
