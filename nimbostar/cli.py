"""The command line: ``python -m nimbostar <job> ...``, or the same through ``spark-submit``."""

import argparse
import importlib
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nimbostar.ledger.store import Outcome
from nimbostar.plans.aliases import merge_aliases, merged_locations, publish_merges
from nimbostar.plans.archive import index_archive
from nimbostar.plans.bundle import bundle_feeds
from nimbostar.plans.compact import compact_star
from nimbostar.plans.daily import backfill, load_day, run_day
from nimbostar.plans.export import export_weather
from nimbostar.plans.extract import Extracted, extract
from nimbostar.plans.land import land
from nimbostar.plans.promote import promote_column
from nimbostar.plans.publish import publish, publish_days, republish_changed_days
from nimbostar.plans.strict import retry_batches, transform_strictly
from nimbostar.plans.takeover import import_star
from nimbostar.plans.transform import transform
from nimbostar.plans.withdraw import withdraw
from nimbostar.quality.locations import find_alias_groups
from nimbostar.queries import TOPICS
from nimbostar.schema import DEFAULT_ZONE
from nimbostar.session import build_session
from nimbostar.sources.jdbc import Database
from nimbostar.sources.scratch import scratch_scope
from nimbostar.sources.transport import HttpTransport
from nimbostar.streaming import run_available_now
from nimbostar.streaming.loads import feed_to_warehouse
from nimbostar.workspace import FACTS, Folders, Workspace

Options = argparse.Namespace

# A JDBC URL may hold a password, so it is not given as an argument.
DATABASE_URL_ENV_VAR = "NIMBOSTAR_DATABASE_URL"


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every function of a session and a snapshot folder, by its name."""
    modules = (
        importlib.import_module(f"nimbostar.queries.{topic}") for topic in TOPICS
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def _format_outcome(outcome: Outcome | None) -> str:
    if outcome is None:
        return "already done"
    lines = (
        "{}: {} inserted, {} updated, {} removed".format(*counts)
        for counts in outcome.tables
    )
    return "\n".join([*lines, f"{outcome.rejected} rows rejected"])


def _require_all_sites(extracted: Extracted) -> str:
    """End with a failure status if a site is missing, so that a scheduler raises the alarm and retries."""
    summary = f"{extracted.files_written} feed files written, {extracted.failed_sites} sites failed"
    if extracted.failed_sites:
        raise SystemExit(summary)
    return summary


def _build_transport(space: Workspace, options: Options) -> HttpTransport:
    return HttpTransport(
        timeout=options.timeout,
        pause=options.pause,
        connections=options.connections,
        zone=space.zone,
    )


def _get_database(space: Workspace, options: Options) -> Database | None:
    if options.database and DATABASE_URL_ENV_VAR not in os.environ:
        raise SystemExit(f"the job needs a JDBC URL in {DATABASE_URL_ENV_VAR}")
    return (
        Database(space.spark, os.environ[DATABASE_URL_ENV_VAR])
        if options.database
        else None
    )


def _extract(space: Workspace, options: Options) -> str:
    """Fetch every unfinished site's locations and write its feed file."""
    transport = _build_transport(space, options)
    target = options.stored_paths
    return _require_all_sites(
        extract(
            space, options.date, transport, options.service_url, default_target=target
        )
    )


def _land(space: Workspace, options: Options) -> str:
    """Load the day's feed files into the raw tables and archive them."""
    return _format_outcome(
        land(space, options.date, again=options.again, log_sites=options.by_site)
    )


def _transform(space: Workspace, options: Options) -> str:
    """Merge the landed rows into the star."""
    merge = (
        transform_strictly
        if options.strict
        else partial(transform, reversible=options.reversible)
    )
    return _format_outcome(merge(space, options.date, again=options.again))


def _retry(space: Workspace, options: Options) -> str:
    """Load the repairs of batches that strict mode held back."""
    return _format_outcome(
        retry_batches(space, options.date, space.spark.read.parquet(options.repairs))
    )


def _publish(space: Workspace, options: Options) -> str:
    """Copy new members and the day's facts to the warehouse."""
    return _format_outcome(
        publish(
            space,
            options.date,
            options.refresh,
            options.again,
            _get_database(space, options),
        )
    )


def _load(space: Workspace, options: Options) -> str:
    """Land, transform and publish the day's waiting files."""
    modes = {name: getattr(options, name) for name in ("again", "strict", "reversible")}
    load_day(space, options.date, database=_get_database(space, options), **modes)
    return f"{options.date} is loaded"


def _day(space: Workspace, options: Options) -> str:
    """Run all four stages."""
    extracted = run_day(
        space,
        options.date,
        _build_transport(space, options),
        options.service_url,
        default_target=options.stored_paths,
        strict=options.strict,
        database=_get_database(space, options),
        progress=lambda stage: print(f"{stage.name.lower()} is done"),
    )
    return _require_all_sites(extracted)


def _backfill(space: Workspace, options: Options) -> str:
    """Load all days from --since to --date in order."""
    missing = backfill(
        space,
        options.since,
        options.date,
        options.strict,
        _get_database(space, options),
    )
    return f"days without files: {', '.join(map(str, missing)) or 'none'}"


def _merge_aliases(space: Workspace, options: Options) -> str:
    """Fold the star's locations that a table of feed rows shows to be one place."""
    with scratch_scope(space.spark):
        merge_aliases(space, find_alias_groups(space.spark.read.parquet(options.feed)))
    return f"{merged_locations(space).read().count()} locations are merged into others"


def _publish_merges(space: Workspace, options: Options) -> str:
    """Carry the star's merged locations into the warehouse."""
    return _format_outcome(
        publish_merges(space, options.date, _get_database(space, options))
    )


def _withdraw(space: Workspace, options: Options) -> str:
    """Take rows back out of the last load, which must have been reversible."""
    return _format_outcome(
        withdraw(
            space, options.date, space.spark.read.parquet(options.rows), options.reason
        )
    )


def _promote(space: Workspace, options: Options) -> str:
    """Make a new feed column a weather reading, and fill its history from the archive."""
    return _format_outcome(promote_column(space, options.date, options.column))


def _import(space: Workspace, options: Options) -> str:
    """Copy the whole star out of the database, or pull one day of it."""
    return _format_outcome(
        import_star(
            space, _get_database(space, options), options.date if options.pull else None
        )
    )


def _compact(space: Workspace, options: Options) -> str:
    """Join the small files of the star's dimensions, and of its facts from --since to --date."""
    rewritten = (
        table
        for table in compact_star(space.star, options.since, options.date)
        if table.folders
    )
    lines = (
        "{}: {} folders went from {} files to {}".format(*table) for table in rewritten
    )
    return "\n".join([*lines, "the star is compacted"])


def _bundle(space: Workspace, options: Options) -> str:
    """Write all sites' archived feeds of the day as one CSV file."""
    return f"{bundle_feeds(space, options.to, options.date)} bundles written"


def _index_archive(space: Workspace, _: Options) -> str:
    """Enter the files that were put into the archive by hand in its index."""
    return f"{index_archive(space)} files entered"


def _watch(space: Workspace, options: Options) -> str:
    """Load new feed files through to the warehouse as a stream."""
    writer = feed_to_warehouse(space)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(space.spark, writer)
    return "the inbox is drained"


def _republish(space: Workspace, _: Options) -> str:
    """Replace every warehouse day that differs from the star."""
    lines = []
    with scratch_scope(space.spark):
        publish_days(space, weather_days=[], air_days=[])
        for part in FACTS:
            days = republish_changed_days(
                getattr(space.star, part).read(), getattr(space.warehouse, part)
            )
            lines.append(
                f"{part}: {days.filter('republished').count()} days republished"
            )
    return "\n".join(lines)


def _export(space: Workspace, options: Options) -> str:
    """Write the day's weather facts as CSV."""
    star = space.star
    facts = star.weather.read_days([options.date]).filter(
        space.warehouse.weather.falls_on([options.date])
    )
    export_weather(facts, star.locations.read(), star.conditions.read(), options.to)
    return f"{options.date} is exported"


def _tidy_ledger(space: Workspace, options: Options) -> str:
    """Close abandoned runs and merge the ledger's small files."""
    with scratch_scope(space.spark):
        expired = space.ledger.expire(timedelta(hours=options.patience_hours)).count()
        space.ledger.compact()
    return f"{expired} abandoned runs closed"


def _build_parser() -> argparse.ArgumentParser:
    deployment = argparse.ArgumentParser(add_help=False)
    deployment.add_argument(
        "root", help="the folder that holds the deployment's files and tables"
    )
    deployment.add_argument(
        "--date", type=date.fromisoformat, help="the run date (default: today)"
    )
    deployment.add_argument(
        "--zone",
        default=DEFAULT_ZONE,
        help="the zone of the clock (default: %(default)s)",
    )
    service = argparse.ArgumentParser(add_help=False)
    service.add_argument("--service-url", required=True)
    service.add_argument(
        "--timeout",
        type=float,
        default=HttpTransport.timeout,
        help="seconds per request",
    )
    service.add_argument(
        "--pause",
        type=float,
        default=HttpTransport.pause,
        help="seconds between two requests",
    )
    service.add_argument("--connections", type=int, default=HttpTransport.connections)
    service.add_argument(
        "--stored-paths",
        nargs="?",
        const="",
        metavar="DEFAULT/",
        help="write each feed to its config's target path, below the site's folder; new configs get DEFAULT/",
    )
    strict = argparse.ArgumentParser(add_help=False)
    mode = argparse.ArgumentParser(add_help=False)
    either = mode.add_mutually_exclusive_group()
    for options in (strict, either):
        options.add_argument(
            "--strict",
            action="store_true",
            help="hold back a whole batch for one bad value",
        )
    either.add_argument(
        "--reversible",
        action="store_true",
        help="keep a journal, so that rows can be withdrawn",
    )
    database = argparse.ArgumentParser(add_help=False)
    database.add_argument(
        "--database",
        action="store_true",
        help=f"publish to the JDBC URL in {DATABASE_URL_ENV_VAR}",
    )
    repeatable = argparse.ArgumentParser(add_help=False)
    repeatable.add_argument(
        "--again",
        action="store_true",
        help="run although the ledger shows the day done",
    )

    parser = argparse.ArgumentParser(prog="nimbostar")
    jobs = parser.add_subparsers(required=True, metavar="job")

    def job(
        run: Callable[[Workspace, Options], str], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        own = jobs.add_parser(
            name,
            parents=[deployment, *shared],
            help=run.__doc__,
            description=run.__doc__,
        )
        own.set_defaults(run=run)
        return own

    job(_extract, service)
    job(_land, repeatable).add_argument(
        "--by-site", action="store_true", help="also log a run for each site"
    )
    job(_transform, repeatable, mode)
    job(_retry).add_argument(
        "--repairs", required=True, help="a Parquet table of feed rows with a row_id"
    )
    job(_publish, repeatable, database).add_argument(
        "--refresh", action="store_true", help="update changed members"
    )
    job(_load, repeatable, mode, database)
    job(_day, service, strict, database)
    job(_backfill, strict, database).add_argument(
        "--since", type=date.fromisoformat, required=True
    )
    job(_merge_aliases).add_argument(
        "--feed", required=True, help="a Parquet table of feed rows"
    )
    job(_publish_merges, database)
    withdrawal = job(_withdraw)
    withdrawal.add_argument(
        "--rows",
        required=True,
        help="a Parquet table of row_id (the line number) and site",
    )
    withdrawal.add_argument("--reason", required=True)
    job(_promote).add_argument(
        "--column", required=True, help="the name in the feed's header"
    )
    takeover = job(_import)
    takeover.add_argument(
        "--pull",
        action="store_true",
        help="only add missing members and the facts of --date",
    )
    takeover.set_defaults(database=True)
    job(_compact).add_argument("--since", type=date.fromisoformat, required=True)
    job(_bundle).add_argument("--to", required=True, help="the folder for the CSV file")
    job(_index_archive)
    job(_watch).add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    job(_republish)
    job(_export).add_argument(
        "--to", required=True, help="the folder for the CSV files"
    )
    job(_tidy_ledger).add_argument("--patience-hours", type=float, default=24)

    query = jobs.add_parser(
        "query", help="Run a report, or rehearse a job, on a snapshot."
    )
    query.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("snapshot", help="a folder of captured Parquet tables")
    query.add_argument(
        "--to",
        help="store the whole result as a new Parquet table instead of showing its start",
    )
    query.set_defaults(run=None)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = _build_parser().parse_args(arguments)
    spark = spark or build_session()
    if options.run:
        space = Workspace(spark, Folders.under(options.root), options.zone)
        options.date = options.date or space.now().date()
        print(options.run(space, options))
        return
    with scratch_scope(spark):
        result = named_queries()[options.name](spark, options.snapshot)
        if options.to:
            result.write.parquet(options.to)
        else:
            result.show(truncate=False)
