"""The command line. Every command that writes is safe to repeat, so any scheduler can run and retry it."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starloom.changes.net import NET_CHANGE_RULES
from starloom.config import Config, ConfigError, read_config
from starloom.facts.star import key_faults, wide_table
from starloom.model import (
    CUSTOMER,
    DIMENSIONS,
    ENTITIES,
    ORDER,
    ORDER_ITEM,
    Entity,
    Star,
)
from starloom.plans import get_all_jobs
from starloom.reports import customers, products, sales
from starloom.session import start_session
from starloom.sources.database import SourceDatabase
from starloom.sources.folder import DataFolder
from starloom.streaming.job import feed_stream
from starloom.streaming.warehouse import ContinuousWarehouse
from starloom.warehouse import adoption, extraction, inventory, loads, upkeep
from starloom.warehouse.journal import BatchConflict, checked_label
from starloom.warehouse.layout import Warehouse

DIMENSIONS_BY_NAME = {entity.name: entity for entity in DIMENSIONS}

REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "calendar-rollup": lambda star: sales.calendar_rollup(star.fact),
    "country-cube": sales.country_cube,
    "as-was-and-as-is": sales.as_was_and_as_is,
    "supplier-growth": sales.supplier_growth,
    "best-sellers": products.best_sellers,
    "running-sales": products.running_sales,
    "abc-classes": products.abc_classes,
    "price-realization": products.price_realization,
    "bought-together": products.bought_together,
    "rfm-scores": customers.rfm_scores,
    "cohort-retention": customers.cohort_retention,
    "key-faults": key_faults,
    "wide-table": wide_table,
}


class Commands:
    """One method per command. Its docstring is the command's help, and a frame that it returns is the output."""

    def __init__(self, config: Config):
        self._config = config

    def load(self, label: str, rule: str, until: str, before: datetime | None) -> None:
        """Stage the new changes and load them into the star, or resume the load with this label."""
        if self._config.feeds:
            feeds = DataFolder(self._spark, self._config.feeds)
            loads.run_load(
                self._warehouse,
                lambda each: feeds.feed(each, end=before),
                label,
                NET_CHANGE_RULES[rule],
                until,
            )
        elif before:
            raise ConfigError("--before applies only to feeds in a folder")
        else:
            extraction.load_from_database(
                self._warehouse, self._database, label, NET_CHANGE_RULES[rule], until
            )

    def dimension(self, label: str, dimension: str) -> None:
        """Load one dimension of the batch that a load with this label has staged."""
        loads.load_staged_dimension(
            self._warehouse, DIMENSIONS_BY_NAME[dimension], label
        )

    def adopt(self) -> None:
        """Convert the tables that [legacy] names into the first batch of a new warehouse."""
        if not self._config.legacy:
            raise ConfigError("the configuration has no [legacy] table")
        adoption.adopt(self._warehouse, self._config.legacy)

    def purge(self) -> None:
        """Delete the staged transactions from the source database's change tables."""
        for feed, rows in extraction.purge_database(
            self._warehouse, self._database
        ).items():
            print(f"{feed}: {rows} rows deleted")

    def follow(self, landing: str, every: str | None) -> None:
        """Keep the star current from the feed files that arrive in a landing folder."""
        streams = {
            entity: feed_stream(self._spark, entity, landing) for entity in ENTITIES
        }
        trigger = {"processingTime": every} if every else {"availableNow": True}
        ContinuousWarehouse(self._warehouse).start(
            streams, **trigger
        ).awaitTermination()

    def status(self) -> DataFrame:
        """List the batches, and count the rows of the star's tables."""
        finished = self._warehouse.journal.last_finished()
        for batch, label in self._warehouse.journal.labels().items():
            print(
                f"batch {batch}: {label}, {'finished' if batch <= finished else 'unfinished'}"
            )
        return inventory.table_counts(self._warehouse)

    def superseded(self) -> None:
        """List the star's folders that later batches have replaced. Nothing is deleted."""
        for folder in inventory.superseded_folders(self._warehouse):
            print(folder)

    def report(self, name: str) -> DataFrame:
        """Run a report on the star as the last finished batch left it."""
        return REPORTS[name](self._warehouse.star())

    def repair(self, label: str, dimension: str) -> None:
        """Merge a dimension's doubled versions, mend its end dates, and point the fact at the survivors."""
        upkeep.repair_dimension(self._warehouse, DIMENSIONS_BY_NAME[dimension], label)

    def resync(
        self, label: str, dimension: str, data_dir: str, taken_at: datetime
    ) -> None:
        """Bring a dimension up to the full extract in <data_dir>/<dimension>_snapshot.parquet."""
        entity = DIMENSIONS_BY_NAME[dimension]
        extract = DataFolder(self._spark, data_dir).snapshot(entity)
        upkeep.resync_dimension(self._warehouse, entity, extract, taken_at, label)

    def infer(self, label: str) -> None:
        """Add placeholder versions for the orders that came before their customer."""
        upkeep.infer_customers(
            self._warehouse, self._taken(CUSTOMER), self._taken(ORDER), label
        )

    def backfill(self, label: str) -> DataFrame:
        """Append the items that loads left out because their order came in another batch, and list them."""
        return upkeep.append_late_items(
            self._warehouse, self._taken(ORDER), self._taken(ORDER_ITEM), label
        )

    def rekey(self, label: str) -> DataFrame:
        """Give fact rows the versions that arrived after them, and list the keys that moved."""
        return upkeep.refresh_keys(
            self._warehouse, self._taken(ORDER), self._taken(ORDER_ITEM), label
        )

    def correct(self, label: str) -> None:
        """Apply the updates and deletes of orders and items to the fact, and close the versions of deleted rows."""
        upkeep.apply_corrections(
            self._warehouse, {entity: self._taken(entity) for entity in ENTITIES}, label
        )

    def erase(self, label: str) -> None:
        """Blank the personal data in every version of the customers that the source has deleted."""
        upkeep.erase_customers(self._warehouse, self._taken(CUSTOMER), label)

    def deduplicate(self, label: str) -> None:
        """Restore one fact row per order item, and unique fact keys."""
        upkeep.deduplicate_fact(self._warehouse, label)

    def compact(self, label: str) -> None:
        """Rewrite the fact's appended batches as one."""
        upkeep.compact_fact(self._warehouse, label)

    def jobs(self) -> None:
        """List the ready-made jobs over a data folder."""
        for name, job in get_all_jobs().items():
            print(f"{name:38}{inspect.getdoc(job)}")

    def run(self, job: str, data_dir: str) -> DataFrame:
        """Run a ready-made job over a data folder."""
        return get_all_jobs()[job](self._spark, data_dir)

    def _taken(self, entity: Entity) -> DataFrame:
        """All changes that the warehouse has taken from a feed, in loads or as a stream."""
        streamed = ContinuousWarehouse(self._warehouse).log(entity).read()
        return self._warehouse.staging(entity).read_history().unionByName(streamed)

    @cached_property
    def _spark(self) -> SparkSession:
        return start_session(
            {**self._config.calendar.as_settings(), **self._config.spark}
        )

    @property
    def _warehouse(self) -> Warehouse:
        if not self._config.warehouse:
            raise ConfigError(
                "this command needs a --config file with a [warehouse] table"
            )
        return Warehouse(self._spark, self._config.warehouse)

    @property
    def _database(self) -> SourceDatabase:
        if not self._config.database:
            raise ConfigError("the configuration has no [database] table")
        return self._config.database.connect(self._spark)


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(arguments))
    command = options.pop("command")
    config = options.pop("config")
    output = options.pop("output", None)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        result = command(
            Commands(read_config(config) if config else Config()), **options
        )
    except (ConfigError, BatchConflict) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if output:
        result.write.parquet(output)
    elif result is not None:
        result.show(truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starloom",
        description="Load change feeds into a star schema, and keep it sound.",
    )
    parser.add_argument(
        "--config", help="a TOML file that names the warehouse and its source"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        method: Callable, label: bool = False, output: bool = False
    ) -> ArgumentParser:
        added = commands.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__
        )
        added.set_defaults(command=method)
        if label:
            added.add_argument(
                "label",
                type=checked_label,
                help="the batch's name, in letters, digits and _.-",
            )
        if output:
            added.add_argument(
                "--output",
                help="a new folder for the whole result; else its first rows are shown",
            )
        return added

    load = command(Commands.load, label=True)
    load.add_argument(
        "--rule",
        choices=NET_CHANGE_RULES,
        default="per_row",
        help="which updates staging keeps",
    )
    load.add_argument(
        "--until",
        choices=loads.STEPS,
        default=loads.FACT_LOAD,
        help="the last step to do",
    )
    load.add_argument(
        "--before",
        type=datetime.fromisoformat,
        help="take only what was committed before this time",
    )
    command(Commands.dimension, label=True).add_argument(
        "dimension", choices=DIMENSIONS_BY_NAME
    )
    command(Commands.adopt)
    command(Commands.purge)
    follow = command(Commands.follow)
    follow.add_argument(
        "landing", help="a folder with one subfolder of Parquet files per feed"
    )
    follow.add_argument(
        "--every",
        help="an interval such as '5 minutes'; without it, take what is there and stop",
    )
    command(Commands.status)
    command(Commands.superseded)
    command(Commands.report, output=True).add_argument("name", choices=REPORTS)
    command(Commands.repair, label=True).add_argument(
        "dimension", choices=DIMENSIONS_BY_NAME
    )
    resync = command(Commands.resync, label=True)
    resync.add_argument("dimension", choices=DIMENSIONS_BY_NAME)
    resync.add_argument("data_dir")
    resync.add_argument(
        "taken_at", type=datetime.fromisoformat, help="when the extract was taken"
    )
    for method in (Commands.backfill, Commands.rekey):
        command(method, label=True, output=True)
    for method in (
        Commands.correct,
        Commands.infer,
        Commands.erase,
        Commands.deduplicate,
        Commands.compact,
    ):
        command(method, label=True)
    command(Commands.jobs)
    run = command(Commands.run, output=True)
    run.add_argument(
        "job",
        choices=get_all_jobs(),
        metavar="job",
        help="a name that the jobs command lists",
    )
    run.add_argument("data_dir")
    return parser
