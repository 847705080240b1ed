"""The command line: load a folder of match files, query a database, or run a job."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorebox.ingest.dataset import Archive, Dataset
from scorebox.ingest.validation import InvalidMatchFiles, find_violations
from scorebox.plans.catalogue import discover_jobs
from scorebox.session import get_cli_session
from scorebox.sources.match_folder import read_match_folder
from scorebox.warehouse import publishing
from scorebox.warehouse.database import Database
from scorebox.warehouse.seasonal import SeasonalPublication
from scorebox.warehouse.summaries import refresh_summaries
from scorebox.warehouse.versions import ExpiredVersion


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    if arguments.action is None:
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        result = arguments.action(get_cli_session(), arguments)
    except (InvalidMatchFiles, ExpiredVersion) as error:
        raise SystemExit(str(error)) from error
    if result is not None and arguments.output:
        result.write.parquet(arguments.output)
    elif result is not None:
        result.show(arguments.show, truncate=False)


def _validate(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return find_violations(read_match_folder(spark, arguments.folder))


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    archive = Archive.from_folder(spark, arguments.folder)
    dataset = Dataset.build(
        archive, arguments.quarantine, arguments.strict, arguments.index
    )
    dataset.to_csv(arguments.destination)


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    archive = Archive.from_folder(spark, arguments.folder)
    database = Database.open(spark, arguments.database)
    publishing.publish(archive, database, arguments.strict, arguments.index)


def _publish_seasons(spark: SparkSession, arguments: argparse.Namespace) -> None:
    archive = Archive.from_folder(spark, arguments.folder)
    SeasonalPublication(archive, Database.open(spark, arguments.database)).publish()


def _upsert(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    files = read_match_folder(spark, arguments.folder)
    return publishing.upsert_files(Database.open(spark, arguments.database), files)


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    parameters = dict(pair.split("=", 1) for pair in arguments.parameter)
    with Database.open(spark, arguments.database).transaction() as transaction:
        return [
            transaction.sql(statement, parameters) for statement in arguments.statements
        ][-1]


def _history(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for commit in Database.open(spark, arguments.database).history():
        print(
            commit.version,
            commit.committed_at or "",
            ", ".join(commit.changed),
            sep="\t",
        )


def _changes(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    database = Database.open(spark, arguments.database)
    return database.changes(arguments.table, arguments.since, arguments.until)


def _restore(spark: SparkSession, arguments: argparse.Namespace) -> None:
    Database.open(spark, arguments.database).restore(
        arguments.version, *arguments.tables
    )


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for name, outcome in refresh_summaries(
        Database.open(spark, arguments.database)
    ).items():
        print(f"{name}: {outcome}")


def _superseded(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for path in Database.open(spark, arguments.database).superseded(
        arguments.keep_from
    ):
        print(path)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return discover_jobs()[arguments.job](spark, arguments.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = [argparse.ArgumentParser(add_help=False) for _ in range(4)]
    folder, database, build_options, output_options = parent_parsers
    folder.add_argument("folder", help="a folder of *.json match files with people.csv")
    database.add_argument("database", help="the location of the database")
    build_options.add_argument(
        "--strict", action="store_true", help="refuse if any file is rejected"
    )
    build_options.add_argument(
        "--index", action="store_true", help="add each row's load order"
    )
    output_options.add_argument(
        "--output", help="write the result to this new folder as Parquet"
    )
    output_options.add_argument(
        "--show", type=int, default=20, help="otherwise print this many rows"
    )

    parser = argparse.ArgumentParser(prog="scorebox", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, action, help_text, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command(
        "validate",
        _validate,
        "list the rules that match files break",
        folder,
        output_options,
    )
    export = add_command(
        "export", _export, "write the seven tables as CSV", folder, build_options
    )
    export.add_argument("destination", help="the folder to export to")
    export.add_argument(
        "--quarantine", help="add the rejected files to this Parquet folder"
    )
    add_command(
        "publish", _publish, "replace the seven tables", folder, database, build_options
    )
    add_command(
        "publish-seasons",
        _publish_seasons,
        "publish by season, or resume",
        folder,
        database,
    )
    add_command(
        "upsert",
        _upsert,
        "add and replace whole matches",
        folder,
        database,
        output_options,
    )
    sql = add_command(
        "sql", _sql, "run SQL statements as one transaction", database, output_options
    )
    sql.add_argument(
        "statements", nargs="+", help="Spark SQL, with :name for each parameter"
    )
    sql.add_argument("--parameter", action="append", default=[], metavar="NAME=TEXT")
    add_command(
        "history", _history, "list the versions and what each changed", database
    )
    changes = add_command(
        "changes", _changes, "list the rows gained and lost", database, output_options
    )
    changes.add_argument("table", help="the table to compare")
    changes.add_argument("since", type=int, help="the earlier version")
    changes.add_argument(
        "--until", type=int, help="the later version, by default the present"
    )
    restore = add_command(
        "restore", _restore, "go back to an earlier version", database
    )
    restore.add_argument("version", type=int, help="a version that 'history' lists")
    restore.add_argument(
        "tables", nargs="*", help="the tables to restore, by default all"
    )
    add_command("refresh", _refresh, "bring the summary tables up to date", database)
    superseded = add_command(
        "superseded", _superseded, "list the data that no table uses now", database
    )
    superseded.add_argument(
        "--keep-from", type=int, help="leave out what versions from this on need"
    )
    run = add_command(
        "run", _run, "run a job over a folder of Parquet tables", output_options
    )
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name that 'jobs' lists"
    )
    run.add_argument("data_dir", help="the folder of Parquet tables")
    add_command("jobs", None, "list the jobs")
    return parser
