"""Load, validate and query a transplant warehouse."""

import argparse
import inspect
import logging
import sys
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from graftline import analytes
from graftline.audits.stored import summarize_constraint_violations
from graftline.catalog import QUERIES
from graftline.errors import GraftlineError
from graftline.functions.chart_fields import LENIENT_RULES, STRICT_RULES
from graftline.operators.constraints import violations
from graftline.plans import curation, maintenance, reports, sharing, warehouse
from graftline.plans.deliveries import Delivery, Stages
from graftline.plans.publishing import validate_and_publish
from graftline.session import get_session
from graftline.sources.dataset import Dataset
from graftline.sources.store import Snapshot, open_store
from graftline.streaming.watches import WATCH_CONFIGS

_SOURCE_HELP = {
    "registry_export": "the registry export: a CSV file or a folder of parts",
    "registry_files": "a folder of registry CSV files from outside sites",
    "registry_workbooks": "a folder of registry workbooks",
    "lab_extract": "the wide lab extract: a CSV file or a folder of parts",
    "lab_files": "a folder of lab CSV files from outside sites",
    "lab_reports": "a folder of PDF lab reports",
    "donor_charts": "a folder of PDF donor charts",
}
_PARAMETER_HELP = {
    "keep_in": "a folder in which to keep the tables and models that the job writes"
}
_DEDUPLICATION_JOBS = {
    "labs": maintenance.remove_repeated_labs,
    "transplants": maintenance.remove_repeated_transplants,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("graftline").setLevel(logging.INFO)
    try:
        result = options.run(get_session(options.master), options)
    except (GraftlineError, FileNotFoundError) as error:
        print(f"graftline: {error}", file=sys.stderr)
        return 1
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="graftline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    for name, handler in (("build", _build), ("resume", _resume), ("update", _update)):
        _add_delivery_options(_add_command(subparsers, name, handler))
    _add_command(subparsers, "adopt", _adopt).add_argument(
        "tables", help="the folder that holds the tables"
    )

    command = _add_command(subparsers, "watch", _watch, folder="landing")
    command.add_argument("store", help="the folder for the job's tables and checkpoint")
    command.add_argument("--job", choices=WATCH_CONFIGS, required=True)
    command.add_argument(
        "--warehouse", help="the warehouse folder, for jobs that look patients up"
    )
    command.add_argument(
        "--interval",
        type=float,
        help="keep running, and look again after this many seconds",
    )

    _add_function_subcommands(
        subparsers, "report", _run_report, reports.REPORTS, "warehouse"
    )
    _add_function_subcommands(subparsers, "run", _run_query, QUERIES, "dataset")
    _add_command(subparsers, "sql", _sql).add_argument("statement")

    _add_command(subparsers, "check", _check).add_argument(
        "--keep-in", help=_PARAMETER_HELP["keep_in"]
    )
    _add_command(subparsers, "cluster", _cluster)
    _add_parameter_options(
        _add_command(subparsers, "purge", _purge), curation.purge_expired
    )
    command = _add_command(subparsers, "deduplicate", _deduplicate)
    command.add_argument(
        "--table",
        choices=_DEDUPLICATION_JOBS,
        default="labs",
        help="default: %(default)s",
    )

    command = _add_command(subparsers, "sample", _sample)
    command.add_argument("target", help="the folder for the sample")
    _add_parameter_options(command, sharing.sample)
    command = _add_command(subparsers, "deidentify", _deidentify)
    command.add_argument("target", help="the folder for the export")
    command.add_argument(
        "--secret-file",
        type=Path,
        required=True,
        help="a local file that holds the secret",
    )
    return parser


def _add_command(
    subparsers: Any,
    name: str,
    handler: Callable,
    doc_source: Callable | None = None,
    folder: str = "warehouse",
) -> argparse.ArgumentParser:
    description = inspect.getdoc(doc_source or handler).replace("``", "")
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.add_argument(folder, help=f"the {folder} folder")
    command.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    command.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    command.add_argument(
        "--rows", type=int, default=40, help="how many rows to print otherwise"
    )
    command.set_defaults(run=handler, name=name)
    return command


def _add_function_subcommands(
    subparsers: Any,
    name: str,
    handler: Callable,
    functions: Mapping[str, Callable],
    folder: str,
) -> None:
    group = subparsers.add_parser(name, help=handler.__doc__).add_subparsers(
        required=True, metavar="NAME"
    )
    for function_name, function in functions.items():
        _add_parameter_options(
            _add_command(group, function_name, handler, function, folder), function
        )


def _add_delivery_options(command: argparse.ArgumentParser) -> None:
    for source, description in _SOURCE_HELP.items():
        command.add_argument(_to_flag(source), help=description)
    command.add_argument(
        "--analyte-map", help="a Parquet table of analyte, lab_code and map_order"
    )
    command.add_argument(
        "--date-spellings",
        nargs="+",
        default=(),
        help="further ways to write a day, as d.M.yyyy",
    )
    command.add_argument(
        "--strict-charts",
        action="store_true",
        help="parse charts with the guarded rules",
    )
    command.add_argument(
        "--skip-stored-labs",
        action="store_true",
        help="leave out results that are stored",
    )


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_parameter_defaults(function: Callable) -> dict[str, Any]:
    parameters = inspect.signature(function).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _add_parameter_options(
    command: argparse.ArgumentParser, function: Callable
) -> None:
    """Add a CLI option for each optional parameter of a function, inferring its type from the default value."""
    kwargs_by_type = {
        bool: {"action": "store_true"},
        tuple: {"nargs": "*"},
        date: {"type": date.fromisoformat},
    }
    for name, default in _get_parameter_defaults(function).items():
        kwargs = kwargs_by_type.get(type(default), {"type": type(default)})
        command.add_argument(
            _to_flag(name),
            default=default,
            help=_PARAMETER_HELP.get(name, "default: %(default)s"),
            **kwargs,
        )


def _call_with_options(
    function: Callable, options: argparse.Namespace, *args: Any
) -> Any:
    return function(
        *args,
        **{name: getattr(options, name) for name in _get_parameter_defaults(function)},
    )


def _build_stages(spark: SparkSession, options: argparse.Namespace) -> Stages:
    known_analytes = (
        analytes.analytes_from_map(spark.read.parquet(options.analyte_map))
        if options.analyte_map
        else analytes.ANALYTES
    )
    stages = Delivery(
        **{source: getattr(options, source) for source in _SOURCE_HELP},
        analytes=known_analytes,
        chart_rules=STRICT_RULES if options.strict_charts else LENIENT_RULES,
        skip_stored_labs=options.skip_stored_labs,
        date_spellings=options.date_spellings,
    ).stages()
    if not stages:
        raise GraftlineError("Name at least one source to load")
    return stages


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the warehouse from scratch from source files, replacing any existing one."""
    history = warehouse.build(spark, _build_stages(spark, options), options.warehouse)
    return warehouse.count_rows_by_stage(history).orderBy("stage_no", "table_name")


def _resume(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the warehouse stage by stage, resuming where an earlier run stopped."""
    return reports.table_row_counts(
        warehouse.resume(spark, _build_stages(spark, options), options.warehouse)
    )


def _update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load new source files into the existing warehouse."""
    return warehouse.diff_snapshots(
        *warehouse.update(spark, _build_stages(spark, options), options.warehouse)
    )


def _adopt(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Initialize a warehouse from five existing ``<name>.parquet`` tables, without moving or modifying them."""
    return reports.table_row_counts(
        Dataset(spark, options.tables).working_copy(options.warehouse)
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the files in a landing folder, resuming from its last checkpoint."""
    watch_config = WATCH_CONFIGS[options.job]
    if watch_config.tables and not options.warehouse:
        raise GraftlineError(f"The job {options.job} needs --warehouse")
    while True:
        tables = (
            warehouse.open_warehouse(spark, options.warehouse)
            if watch_config.tables
            else {}
        )
        result = watch_config.catch_up(spark, options.landing, options.store, tables)
        if options.interval is None:
            return result
        time.sleep(options.interval)


def _check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the stored rows that violate each key, not-null and foreign key constraint."""
    tables = warehouse.open_warehouse(spark, options.warehouse)
    violations_df = violations(tables)
    if options.keep_in:
        violations_df = (
            open_store(spark, options.keep_in)
            .replace(violations=violations_df)
            .publish()["violations"]
        )
    return summarize_constraint_violations(violations_df, tables).orderBy(
        "table_name", "column_name", "kind"
    )


def _deduplicate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Deduplicate lab results or transplants that were loaded more than once, and list the removed rows."""
    snapshot = warehouse.open_warehouse(spark, options.warehouse)
    return (
        _DEDUPLICATION_JOBS[options.table](snapshot)
        .publish()
        .written_since(snapshot, f"removed_{options.table}")
    )


def _cluster(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rewrite labs and transplants, clustered by patient and date."""
    clustered = maintenance.cluster_by_patient(
        warehouse.open_warehouse(spark, options.warehouse)
    )
    return reports.table_row_counts(clustered.publish())


def _purge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish a version without the recipients whose retention period has expired, and list the removed rows."""
    snapshot = warehouse.open_warehouse(spark, options.warehouse)
    return validate_and_publish(
        snapshot, _call_with_options(curation.purge_expired, options, snapshot)
    ).written_since(snapshot, "purged_rows")


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a SQL statement on the warehouse tables, including quarantine tables."""
    tables = warehouse.open_warehouse(spark, options.warehouse)
    reports.register_views(tables, list(tables))
    return spark.sql(options.statement)


def _sample(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write a smaller warehouse containing a sample of the recipients."""
    sampled = _call_with_options(
        sharing.sample, options, warehouse.open_warehouse(spark, options.warehouse)
    )
    return reports.table_row_counts(
        Snapshot(spark, options.target).replace(**sampled).publish()
    )


def _deidentify(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export pseudonymized demographics, transplants and labs, and show the private audit report."""
    tables = warehouse.open_warehouse(spark, options.warehouse)
    pseudonym_map = sharing.build_pseudonym_map(
        tables, options.secret_file.read_text().strip()
    )
    Snapshot(spark, options.target).replace(
        **sharing.deidentify(tables, pseudonym_map)
    ).publish()
    return sharing.build_deidentification_audit(tables, pseudonym_map)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a standard report on a warehouse."""
    return _call_with_options(
        reports.REPORTS[options.name],
        options,
        warehouse.open_warehouse(spark, options.warehouse),
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a warehouse or a folder of Parquet tables."""
    return _call_with_options(QUERIES[options.name], options, spark, options.dataset)
