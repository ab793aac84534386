"""Command-line interface for running warehouse jobs and reports from a shell or a scheduler."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tillhouse.jobs import maintenance, rebuilds, runs, serving
from tillhouse.operators.joins import union_all
from tillhouse.plans import star
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.plans.retail import StoredRetailData
from tillhouse.queries import discover_queries
from tillhouse.session import build_session
from tillhouse.sources.catalog import TABLES
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.formats import CsvDialect
from tillhouse.sources.staging import Staging
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import bronze
from tillhouse.streaming.live import LIVE_JOBS


def _get_session(options: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        options.master, dict(options.conf)
    )


def _build_warehouse(options: Namespace) -> Warehouse:
    dialect = CsvDialect(options.csv_dialect)
    feed_folders = dict(options.feed_folder)
    return Warehouse(
        _get_session(options), options.root, options.environment, dialect, feed_folders
    )


def _build_parameters(options: Namespace) -> Parameters:
    return Parameters(
        as_of=options.as_of or datetime.now(UTC).date(),
        rates={**DEFAULTS.rates, **dict(options.rate)},
        fallback_rate=options.fallback_rate,
        stockout_threshold=options.stockout_threshold,
    )


def _land(options: Namespace) -> DataFrame:
    """Write batches from a staging folder to the landing zone, skipping rows that have already landed."""
    warehouse = _build_warehouse(options)
    staging = Staging(warehouse.spark, options.staging)
    batch_filter = (
        lit(True) if options.batch is None else col("batch_no") == options.batch
    )
    runs.land(
        warehouse, {feed: staging.read(feed).where(batch_filter) for feed in FEEDS}
    )
    return _audit(options)


def _audit(options: Namespace) -> DataFrame:
    """Count the records in every landing folder as of each batch."""
    return _build_warehouse(options).landing.audit().orderBy(desc("batch_no"), "feed")


def _ingest(options: Namespace) -> DataFrame:
    """Load new landed files into bronze, split into valid and quarantined rows."""
    warehouse = _build_warehouse(options)
    bronze.ingest(warehouse)
    return bronze.ingestion_summary(warehouse)


def _transform(options: Namespace) -> DataFrame:
    """Merge new bronze rows into silver and replace the marts."""
    warehouse = _build_warehouse(options)
    runs.transform(warehouse, _build_parameters(options))
    return runs.mart_totals(warehouse)


def _run(options: Namespace) -> DataFrame:
    """Run the ingest and transform steps."""
    warehouse = _build_warehouse(options)
    runs.run(warehouse, _build_parameters(options))
    if options.run_no is not None:
        serving.record_quality_results(
            warehouse, options.run_no, _build_parameters(options)
        )
    return runs.mart_totals(warehouse)


def _star(options: Namespace) -> DataFrame:
    """Rebuild the star schema from silver and validate its primary keys."""
    warehouse = _build_warehouse(options)
    return star.publish_star(
        warehouse, StoredRetailData(warehouse, _build_parameters(options))
    )


def _live(options: Namespace) -> DataFrame:
    """Refresh one live table from bronze."""
    warehouse = _build_warehouse(options)
    result = LIVE_JOBS[options.table](
        warehouse, StoredRetailData(warehouse, _build_parameters(options))
    )
    warehouse.announce(options.table)
    return result


def _compact(options: Namespace) -> DataFrame:
    """Compact the events appended since the last compaction into a few files per day."""
    return maintenance.compact(_build_warehouse(options).table("silver_clickstream"))


def _replay(options: Namespace) -> DataFrame:
    """Repair quarantined order lines from the product catalog and re-ingest them."""
    warehouse = _build_warehouse(options)
    return (
        maintenance.replay_quarantine(warehouse, warehouse.read("silver_products"))
        .groupBy("outcome")
        .count()
    )


def _gate(options: Namespace) -> DataFrame:
    """Update a feed's quality gate rules and reapply them to previously ingested rows."""
    warehouse = _build_warehouse(options)
    (feed,) = (feed for feed in FEEDS if feed.name == options.feed)
    rules = {
        name: condition
        for name, condition in {**warehouse.gate(feed), **dict(options.rules)}.items()
        if condition
    }
    rebuilds.update_quality_gates(
        warehouse, {feed.name: rules}, _build_parameters(options)
    )
    return bronze.ingestion_summary(warehouse)


def _erase(options: Namespace) -> DataFrame:
    """Erase deleted customers from all tables, and list the old files and folders that you must then delete."""
    warehouse = _build_warehouse(options)
    rebuilds.erase_deleted_customers(warehouse, _build_parameters(options))
    folders = warehouse.spark.createDataFrame(
        [(folder,) for folder in warehouse.superseded_folders()], "path string"
    )
    return union_all(
        [
            folders,
            *(warehouse.landing.superseded_files(feed).toDF("path") for feed in FEEDS),
        ]
    )


def _sql(options: Namespace) -> DataFrame:
    """Run a SQL statement over the warehouse's tables."""
    warehouse = _build_warehouse(options)
    warehouse.announce(
        *[
            name
            for name in warehouse.register_views()
            if f".{name}" in options.statement
        ]
    )
    return warehouse.spark.sql(options.statement)


def _superseded(options: Namespace) -> None:
    """List the folders no longer referenced by any table, so the storage retention policy can expire them."""
    for folder in _build_warehouse(options).superseded_folders():
        print(folder)


def _query(options: Namespace) -> DataFrame:
    """Run one query over a staging folder or over the <root>/<environment> folder of a warehouse."""
    query_fn = discover_queries()[options.name]
    accepted_params = inspect.signature(query_fn).parameters
    if options.root and "root" not in accepted_params:
        raise SystemExit(
            f"{options.name} publishes no table, so it takes no --root; use --output"
        )
    all_kwargs = {
        "parameters": _build_parameters(options),
        "root": options.root,
        "environment": options.environment,
    }
    query_kwargs = {
        name: value for name, value in all_kwargs.items() if name in accepted_params
    }
    return query_fn(_get_session(options), options.data_dir, **query_kwargs)


def _queries(options: Namespace) -> None:
    """List the queries."""
    for name, query_fn in sorted(discover_queries().items()):
        print(f"{name:32}{_get_doc_summary(query_fn)}")


def _tables(options: Namespace) -> None:
    """List the warehouse's tables."""
    for name, table in TABLES.items():
        print(f"{name:38}{table.description}")


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_setting(argument: str) -> tuple[str, str]:
    name, separator, value = argument.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {argument!r}")
    return name, value


def _parse_rate(argument: str) -> tuple[str, float]:
    currency, value = _parse_setting(argument)
    return currency, float(value)


def _build_parser() -> ArgumentParser:
    spark_parser = ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="Spark master, if not started by spark-submit"
    )
    spark_parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    spark_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result as Parquet to this new folder",
    )
    spark_parser.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="ROWS",
        help="rows to print without --output",
    )

    warehouse_parser = ArgumentParser(add_help=False, parents=[spark_parser])
    warehouse_parser.add_argument(
        "--root",
        required=True,
        help="the folder that holds the warehouse's environments",
    )
    warehouse_parser.add_argument(
        "--environment", help="default: the setting spark.tillhouse.environment, or dev"
    )
    warehouse_parser.add_argument(
        "--csv-dialect",
        choices=[dialect.value for dialect in CsvDialect],
        default="lines",
    )
    warehouse_parser.add_argument(
        "--feed-folder",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="FEED=FOLDER",
    )

    business_parser = ArgumentParser(add_help=False)
    business_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="default: today in UTC",
    )
    business_parser.add_argument(
        "--rate", type=_parse_rate, action="append", default=[], metavar="CURRENCY=ZAR"
    )
    business_parser.add_argument(
        "--fallback-rate", type=float, default=DEFAULTS.fallback_rate
    )
    business_parser.add_argument(
        "--stockout-threshold", type=int, default=DEFAULTS.stockout_threshold
    )

    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        action: Callable[[Namespace], DataFrame | None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=_get_doc_summary(action),
            description=_get_doc_summary(action),
        )
        subparser.set_defaults(action=action)
        return subparser

    land = add_command("land", _land, warehouse_parser)
    land.add_argument("staging")
    land.add_argument("--batch", type=int, help="land this delivery only")
    add_command("audit", _audit, warehouse_parser)
    add_command("ingest", _ingest, warehouse_parser)
    add_command("transform", _transform, warehouse_parser, business_parser)
    run = add_command("run", _run, warehouse_parser, business_parser)
    run.add_argument(
        "--run-no",
        type=int,
        help="add the results of all rules to quality_history under this number",
    )
    gate = add_command("gate", _gate, warehouse_parser, business_parser)
    gate.add_argument("feed", choices=[feed.name for feed in FEEDS])
    gate.add_argument(
        "rules",
        type=_parse_setting,
        nargs="+",
        metavar="RULE=CONDITION",
        help="no condition drops the rule",
    )
    add_command("erase", _erase, warehouse_parser, business_parser)
    add_command("star", _star, warehouse_parser, business_parser)
    add_command("live", _live, warehouse_parser, business_parser).add_argument(
        "table", choices=LIVE_JOBS
    )
    add_command("compact", _compact, warehouse_parser)
    add_command("replay", _replay, warehouse_parser)
    add_command("superseded", _superseded, warehouse_parser)
    add_command("sql", _sql, warehouse_parser).add_argument("statement")
    query = add_command("query", _query, spark_parser, business_parser)
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--root",
        help="keep the tables that the query publishes in the warehouse under this folder",
    )
    query.add_argument("--environment")
    add_command("queries", _queries)
    add_command("tables", _tables)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result or write it as Parquet."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result = options.action(options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)
