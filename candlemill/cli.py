"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.dates import EXCHANGE_ZONE
from candlemill.learning import forecasts
from candlemill.operators.metrics import filter_return_outliers
from candlemill.operators.normalize import BACKFILL_DAYS, DAILY_LOOKBACK_DAYS
from candlemill.plans import (
    backfill,
    daily,
    incremental,
    landed,
    maintenance,
    marts,
    repair,
    workflows,
)
from candlemill.queries.common import DATABASE
from candlemill.queries.directory import QUERIES
from candlemill.session import build_session
from candlemill.sources.database import Database
from candlemill.sources.frames import read_wide_frames
from candlemill.sources.nifty import NiftyInputs
from candlemill.sources.tables import BACKFILL_LIST, DAILY_LIST, Inputs
from candlemill.storage.warehouse import BRONZE, INDICATOR_MART, TABLE_NAMES, Warehouse
from candlemill.streaming import boards, ingest, monitors

log = logging.getLogger(__name__)

_STREAMING_JOBS = {
    "ingest": ingest.ingest_stream,
    "indicators": ingest.stream_indicators,
    "latest_quotes": boards.stream_latest_quotes,
    "weekly_bars": boards.stream_weekly_bars,
    "rsi_alerts": monitors.stream_rsi_alerts,
}

# The argparse settings for each command parameter. Defaults come from the method signatures.
_OPTIONS = {
    "as_of": {"type": date.fromisoformat, "help": "the day to run for, as yyyy-mm-dd"},
    "run_days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the runs to apply; by default all in the feed",
    },
    "days_back": {"type": int, "help": "the lookback in calendar days"},
    "database": {"help": "the catalog database that shows the tables to SQL users"},
    "landing": {
        "help": "a folder of <ticker>/<name>.csv and .json files, instead of the table quote_files"
    },
    "frames": {
        "help": "a Parquet frame with a column per ticker, or a folder of download_id=<id>/ with JSON lines"
    },
    "stream": {"choices": [*_STREAMING_JOBS, "feed_quality", "sector_board"]},
    "every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "files_per_batch": {"type": int},
    "report": {"choices": workflows.DASHBOARD_REPORTS},
    "symbol": {"help": "narrow the price history to one stock"},
    "table": {"choices": TABLE_NAMES},
    "url": {"help": "the JDBC URL of the database"},
    "jdbc_options": {
        "type": Path,
        "help": "a JSON file of further JDBC options, such as user and password",
    },
    "model": {"choices": ["direction", "volatility"]},
    "model_path": {"help": "the folder of the saved model"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
}


class JobFailedError(Exception):
    """Raised when a job runs to completion but its result indicates a failure."""


@dataclass(frozen=True)
class Commands:
    """CLI subcommands, one per public method. A returned DataFrame is displayed, or written to --output."""

    spark: SparkSession
    arguments: argparse.Namespace

    @property
    def _inputs(self) -> Inputs:
        inputs_cls = NiftyInputs if self.arguments.builtin_lists else Inputs
        return inputs_cls(self.spark, self._required("inputs"), self.arguments.format)

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self._required("warehouse"))

    @property
    def _downloads(self) -> tuple[DataFrame, DataFrame]:
        return self._inputs.downloads(), self._inputs.universe(BACKFILL_LIST)

    @property
    def _feed(self) -> tuple[DataFrame, DataFrame]:
        return self._inputs.quotes(), self._inputs.universe(DAILY_LIST)

    def _required(self, option: str) -> str:
        if not getattr(self.arguments, option):
            raise SystemExit(f"{self.arguments.command} needs --{option}")
        return getattr(self.arguments, option)

    def first_build(
        self,
        as_of: date | None = None,
        days_back: int = BACKFILL_DAYS,
        database: str = DATABASE,
    ) -> None:
        """Backfill a new warehouse and build all downstream layers."""
        sources = *self._downloads, self._inputs.sector_map()
        workflows.first_time_build(
            *sources, self._warehouse, database, as_of or _today(), days_back
        )

    def adopt(self) -> None:
        """Initialize the bronze table by copying the input Parquet table bronze_stock_prices."""
        self._warehouse.adopt(self._inputs.path(BRONZE))

    def backfill(
        self, as_of: date | None = None, days_back: int = BACKFILL_DAYS
    ) -> DataFrame:
        """Load bulk downloads that pass the quality gate, accepting or rejecting each in full."""
        return backfill.backfill(
            *self._downloads, self._warehouse, as_of or _today(), days_back
        ).verdicts

    def backfill_frames(
        self, frames: str, as_of: date | None = None, days_back: int = BACKFILL_DAYS
    ) -> DataFrame:
        """Backfill from the vendor's wide-format data and report the result for every ticker in the universe."""
        sources = read_wide_frames(self.spark, frames), self._inputs.universe(
            BACKFILL_LIST
        )
        return backfill.backfill_by_ticker(
            *sources, self._warehouse, as_of or _today(), days_back
        )

    def repair(
        self, as_of: date | None = None, days_back: int = BACKFILL_DAYS
    ) -> DataFrame:
        """Upsert new bulk downloads into the bronze table, back-adjust older bars and rebuild the marts."""
        sources = *self._downloads, self._inputs.sector_map()
        return (
            repair.repair_history(
                *sources, self._warehouse, as_of or _today(), days_back
            )
            .groupBy("action")
            .count()
        )

    def append(
        self, as_of: date | None = None, days_back: int = BACKFILL_DAYS
    ) -> DataFrame:
        """Append bulk downloads, enforcing only the bronze table's constraints."""
        return backfill.append_downloads(
            *self._downloads, self._warehouse, as_of or _today(), days_back
        )

    def daily_load(
        self, run_days: list[date] | None = None, days_back: int = DAILY_LOOKBACK_DAYS
    ) -> DataFrame:
        """Load scheduled runs of the daily feed."""
        runs_df = daily.daily_load(*self._feed, self._warehouse, run_days, days_back)
        if failed_count := runs_df.filter(F.col("status") == daily.FAILED).count():
            raise JobFailedError(
                f"{failed_count} runs offered a quote that can't be stored; see the table run_log"
            )
        return runs_df

    def end_of_day(
        self, as_of: date | None = None, days_back: int = DAILY_LOOKBACK_DAYS
    ) -> None:
        """Load one day's run, check the bronze table and rebuild the marts."""
        sources = *self._feed, self._inputs.sector_map()
        run = workflows.end_of_day(
            *sources, self._warehouse, as_of or _today(), days_back
        ).run
        if run.status != daily.LOADED:
            raise JobFailedError(
                f"the run of {run.run_date} stored nothing: {run.status}"
            )

    def catch_up(self, days_back: int = DAILY_LOOKBACK_DAYS) -> DataFrame:
        """Insert the bars that the scheduled runs missed."""
        return (
            daily.catch_up(*self._feed, self._warehouse, days_back)
            .groupBy("origin")
            .count()
        )

    def upsert(self) -> DataFrame:
        """Upsert the vendor's corrections into the bronze table."""
        return (
            daily.upsert_latest(*self._feed, self._warehouse).groupBy("action").count()
        )

    def load_files(self, landing: str | None = None) -> DataFrame:
        """Load CSV and JSON files from the landing zone, skipping invalid files."""
        files_df = self._inputs.landed_files(landing)
        return landed.load_files(
            files_df, self._inputs.universe(DAILY_LIST), self._warehouse
        )

    def daily_files(
        self,
        landing: str | None = None,
        run_days: list[date] | None = None,
        days_back: int = DAILY_LOOKBACK_DAYS,
    ) -> DataFrame:
        """Load scheduled runs from the files that landed on each run date."""
        sources = self._inputs.landed_files(landing), self._inputs.universe(DAILY_LIST)
        return landed.daily_file_load(*sources, self._warehouse, run_days, days_back)

    def refresh(self) -> None:
        """Run a full refresh of both marts."""
        marts.refresh_marts(self._warehouse, self._inputs.sector_map())

    def update(self) -> None:
        """Incrementally update both marts with newly loaded bars."""
        incremental.update_indicator_mart(self._warehouse)
        incremental.update_sector_mart(self._warehouse, self._inputs.sector_map())

    def check(self, as_of: date | None = None) -> None:
        """Warn if the bronze table is stale, and fail if it or a mart violates a data quality rule."""
        daily.report_freshness(self._warehouse.read(BRONZE), as_of or _today())
        if (
            failed_checks := maintenance.check_warehouse(self._warehouse)
            .filter("NOT passed")
            .collect()
        ):
            raise JobFailedError(
                ", ".join(
                    f"{row.rule}: {row.violations} violations" for row in failed_checks
                )
            )

    def compact(self, table: str = BRONZE) -> DataFrame | None:
        """Compact a table (bronze by default) into a few large files."""
        if table == BRONZE:
            return maintenance.compact_store(self._warehouse)
        return maintenance.compact_table(self._warehouse, table)

    def list_unused(self) -> None:
        """Print the directories that no table references, for cleanup by a retention policy."""
        for location in maintenance.unused_locations(self._warehouse):
            print(location)

    def register(self, database: str = DATABASE) -> None:
        """Register the bronze table, both views and both marts in a catalog database that later jobs keep in sync."""
        self._warehouse.register(database)

    def stream(
        self, stream: str, every: str | None = None, files_per_batch: int | None = None
    ) -> None:
        """Process the files that have arrived since the stream's last checkpoint."""
        inputs, warehouse = self._inputs, self._warehouse
        if stream == "sector_board":
            start = boards.stream_sector_board
            sources = (inputs.bronze_stream(files_per_batch), inputs.sector_map())
        elif stream == "feed_quality":
            start = monitors.stream_quality_monitor
            sources = (inputs.quote_stream(files_per_batch),)
        else:
            start = _STREAMING_JOBS[stream]
            sources = (
                inputs.quote_stream(files_per_batch),
                inputs.universe(DAILY_LIST),
            )
        start(*sources, warehouse, every).awaitTermination()

    def report(
        self, report: str, as_of: date | None = None, symbol: str | None = None
    ) -> DataFrame:
        """Read a dashboard report from the marts, by default for their latest date."""
        return workflows.publish_dashboard(
            marts.read_marts(self._warehouse), as_of, symbol
        )[report]

    def show(self, table: str) -> DataFrame:
        """Read a warehouse table."""
        return self._warehouse.read(table)

    def publish(self, url: str, jdbc_options: Path | None = None) -> None:
        """Build the marts from a relational database's bronze table and publish them there."""
        database = Database(
            self.spark,
            url,
            json.loads(jdbc_options.read_text()) if jdbc_options else {},
        )
        workflows.publish_to_database(database, self._inputs.sector_map())

    def train(self, model: str, model_path: str, as_of: date | None = None) -> None:
        """Train a forecasting model on the indicator mart's outcomes before a cutoff date, and save it."""
        train = (
            forecasts.train_direction
            if model == "direction"
            else forecasts.train_volatility
        )
        train(self._examples(model), as_of or _today(), model_path)

    def forecast(
        self, model: str, model_path: str, as_of: date | None = None
    ) -> DataFrame:
        """Score the indicator mart with a saved model, optionally starting from a given date."""
        predict = (
            forecasts.predict_direction
            if model == "direction"
            else forecasts.predict_volatility
        )
        return predict(
            self._examples(model).filter(F.col("date") >= (as_of or date.min)),
            model_path,
        )

    def _examples(self, model: str) -> DataFrame:
        mart_df = self._warehouse.read(INDICATOR_MART)
        if model == "direction":
            return forecasts.direction_examples(mart_df)
        return forecasts.build_volatility_examples(filter_return_outliers(mart_df))

    def query(self, query: str) -> DataFrame:
        """Run a predefined query over the Parquet input tables."""
        return QUERIES[query](self.spark, self._required("inputs"))


def _today() -> date:
    return datetime.now(ZoneInfo(EXCHANGE_ZONE)).date()


def _parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--inputs", help="the folder of input tables")
    shared.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "json", "csv"],
        help="of the inputs",
    )
    shared.add_argument(
        "--builtin-lists",
        action="store_true",
        help="use the built-in tickers and sectors",
    )
    shared.add_argument("--warehouse", help="the folder of the warehouse")
    shared.add_argument(
        "--output",
        help="write the resulting rows to this new Parquet folder instead of showing some",
    )

    parser = argparse.ArgumentParser(
        prog="candlemill", description="Load daily stock bars and analyse them."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), parents=[shared], help=method.__doc__
        )
        _, *parameters = inspect.signature(method).parameters.values()
        subparser.set_defaults(
            method=method, parameters=[parameter.name for parameter in parameters]
        )
        for parameter in parameters:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **_OPTIONS[parameter.name])
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=parameter.default, **_OPTIONS[parameter.name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 on `JobFailedError` so that a scheduler can retry."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    kwargs = {name: getattr(args, name) for name in args.parameters}
    try:
        result_df = args.method(Commands(build_session(), args), **kwargs)
    except JobFailedError as error:
        log.error("%s", error)
        return 1
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(truncate=False)
    return 0
