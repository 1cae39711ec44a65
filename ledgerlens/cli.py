"""The command line: load and collect responses, run the named jobs and ad-hoc SQL, and look after a store."""

from __future__ import annotations

import ast
import inspect
import signal
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from ledgerlens.functions.named import register_functions
from ledgerlens.ingest import CHAINS, Chain, chains_named
from ledgerlens.ingest.backlog import load_backlog
from ledgerlens.ingest.loader import output_tables
from ledgerlens.operators.run_state import MAIN_COLLECTOR, SAFETY_LIMITS, Limits
from ledgerlens.plans import catalog
from ledgerlens.plans.loading.jobs import OWN_TABLES
from ledgerlens.session import build_session, run_in_parallel
from ledgerlens.sources.commits import ConflictError
from ledgerlens.sources.json_lines import write_json_lines
from ledgerlens.sources.landing import (
    FILE_FORMATS,
    has_landed,
    get_landed_size_bytes,
    read_landed_table,
)
from ledgerlens.sources.retractions import retractions_of
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import STORED_TABLES, Table
from ledgerlens.streaming.collection import CollectionOptions, CollectionRun
from ledgerlens.streaming.follow import (
    DEFAULT_INTERVAL_SECONDS,
    catch_up,
    start_live_view,
)
from ledgerlens.streaming.run_log import AlreadyRunningError, NotRunningError, RunLog
from ledgerlens.streaming.views import VIEWS

GIB = 1024**3


class CommandError(Exception):
    """A command cannot do what was asked. The message is for the user."""


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.action(arguments)
    except (
        CommandError,
        AnalysisException,
        ConflictError,
        AlreadyRunningError,
        NotRunningError,
    ) as error:
        print(f"ledgerlens: {error}", file=sys.stderr)
        return 1
    return 0


def init(arguments: Namespace) -> None:
    """Create the tables that a store lacks."""
    _open_store(arguments).create(STORED_TABLES)


def load(arguments: Namespace) -> None:
    """Load all landed responses once. Whatever is stored already is skipped."""
    store = _open_store(arguments)
    landing = arguments.landing
    file_format = arguments.format
    chosen = chains_named(arguments.chains)
    chains = [
        chain
        for chain in chosen
        if has_landed(store.spark, landing, chain.responses, file_format)
    ]
    if not chains:
        raise CommandError(f"no {file_format} responses have landed in {landing}")

    def load_chain(chain: Chain) -> None:
        responses = read_landed_table(
            store.spark, landing, chain.responses, file_format
        )
        size_bytes = get_landed_size_bytes(
            store.spark, landing, chain.responses, file_format
        )
        load_backlog(chain, responses, size_bytes, store, arguments.sample)

    run_in_parallel(store.spark, load_chain, chains)
    print(f"loaded: {', '.join(chain.name for chain in chains)}")


def start(arguments: Namespace) -> None:
    """Load responses as they land, until stopped or until a limit is reached."""
    limits = Limits(
        timedelta(minutes=arguments.max_minutes), int(arguments.max_gib * GIB)
    )
    options = CollectionOptions(
        chains=chains_named(arguments.chains),
        interval=arguments.interval,
        limits=None if arguments.no_limits else limits,
        collector_id=arguments.collector,
        sample=arguments.sample,
        file_format=arguments.format,
        max_files=arguments.max_files,
        views=tuple(VIEWS[name] for name in dict.fromkeys(arguments.views)),
    )
    with CollectionRun(
        _open_store(arguments), arguments.landing, options
    ) as collection:
        usual_handler = signal.signal(
            signal.SIGTERM, lambda *_: collection.request_stop()
        )
        try:
            collection.wait()
        finally:
            signal.signal(signal.SIGTERM, usual_handler)
    print(f"stopped: {collection.stop_reason}")
    if collection.failures:
        raise CommandError(f"collection failed for {', '.join(collection.failures)}")


def stop(arguments: Namespace) -> None:
    """Ask a running collector to stop after its present batch."""
    RunLog(_open_store(arguments), arguments.collector).request_stop()


def view(arguments: Namespace) -> None:
    """Keep a view current with the changes of a store."""
    kept = VIEWS[arguments.name]
    source = _open_store(arguments)
    target = Store(source.spark, arguments.out)
    if arguments.once:
        catch_up(kept, source, target)
    else:
        with start_live_view(kept, source, target, arguments.interval) as live:
            live.wait()


def jobs(arguments: Namespace) -> None:
    """List the named jobs."""
    for area in catalog.AREAS:
        print(area)
        for name, job in catalog.get_area_jobs(area).items():
            print(f"  {name:34}{catalog.get_job_summary(job)}")


def run(arguments: Namespace) -> None:
    """Run a named job."""
    job = catalog.all_jobs()[arguments.job]
    accepted = list(inspect.signature(job).parameters)[2:]
    parameters = dict(arguments.set)
    if arguments.out:
        parameters["out_dir"] = arguments.out
    if "as_of" in accepted:
        parameters["as_of"] = arguments.as_of or datetime.now(UTC).replace(
            microsecond=0
        )
    if unknown := [name for name in parameters if name not in accepted]:
        raise CommandError(
            f"{arguments.job} has no parameter {unknown[0]}; it takes {', '.join(accepted) or 'none'}"
        )
    _output_result(
        job(build_session(arguments.master), arguments.store, **parameters), arguments
    )


def sql(arguments: Namespace) -> None:
    """Run Spark SQL over a store's tables and views. SHOW TABLES and SHOW USER FUNCTIONS tell what there is."""
    store = _open_store(arguments)
    store.register_views(_get_known_tables())
    for kept in (kept for kept in VIEWS.values() if store.exists(kept.table)):
        kept.result(store).createOrReplaceTempView(kept.name)
    register_functions(store.spark)
    _output_result(store.spark.sql(arguments.statement), arguments)


def compact(arguments: Namespace) -> None:
    """Merge each table's small batches, and list the folders that are no longer read."""
    store = _open_store(arguments)
    for table in filter(
        store.is_managed,
        [*_get_known_tables(), *map(retractions_of, _get_known_tables())],
    ):
        store.compact(table)
        for path in store.unused_paths(table):
            print(path)


def _open_store(arguments: Namespace) -> Store:
    return Store(build_session(arguments.master), arguments.store)


def _get_known_tables() -> list[Table]:
    """Every table that collection, a job or a view writes, each with all the columns that any of them gives it."""
    kept_by_views = (
        table for kept in VIEWS.values() for table in (kept.table, *kept.helper_tables)
    )
    collected = (table for chain in CHAINS for table in output_tables(chain))
    widest: dict[str, Table] = {}
    for table in (*STORED_TABLES, *OWN_TABLES, *kept_by_views, *collected):
        widest[table.name] = widest.get(table.name, table).extended(table.schema)
    return list(widest.values())


def _output_result(result: DataFrame, arguments: Namespace) -> None:
    if arguments.order_by:
        result = result.orderBy(arguments.order_by, ascending=not arguments.descending)
    if arguments.save:
        write_json_lines(result, arguments.save)
    else:
        result.show(arguments.rows, truncate=False)


def _assignment(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        raise ArgumentTypeError(
            f"expected NAME=VALUE with a Python literal, not {text!r}"
        ) from None


def _build_parser() -> ArgumentParser:
    store = ArgumentParser(add_help=False)
    store.add_argument(
        "--store", required=True, help="the folder that holds the tables"
    )
    store.add_argument("--master", help="Spark master, unless spark-submit gives it")

    landing = ArgumentParser(add_help=False)
    names = [chain.name for chain in CHAINS]
    landing.add_argument(
        "--landing", required=True, help="the folder in which responses land"
    )
    landing.add_argument(
        "--format", choices=FILE_FORMATS, default="parquet", help="of the landed files"
    )
    landing.add_argument("--chains", nargs="+", choices=names, default=names)
    landing.add_argument(
        "--sample",
        action="store_true",
        help="keep only each block's leading transactions",
    )

    collector = ArgumentParser(add_help=False)
    collector.add_argument(
        "--collector",
        type=int,
        default=MAIN_COLLECTOR,
        help="its id in the state table",
    )

    polling = ArgumentParser(add_help=False)
    polling.add_argument(
        "--interval",
        type=float,
        default=DEFAULT_INTERVAL_SECONDS,
        help="seconds between batches",
    )

    result = ArgumentParser(add_help=False)
    result.add_argument("--rows", type=int, default=20, help="how many rows to show")
    result.add_argument(
        "--order-by", nargs="+", metavar="COLUMN", help="sort the rows first"
    )
    result.add_argument(
        "--descending", action="store_true", help="sort from the greatest"
    )
    result.add_argument(
        "--save",
        metavar="FOLDER",
        help="write all rows to this new folder as JSON lines instead",
    )

    parser = ArgumentParser(prog="ledgerlens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__,
            help=action.__doc__,
            description=action.__doc__,
            parents=parents,
        )
        added.set_defaults(action=action)
        return added

    command(init, store)
    command(load, store, landing)
    starting = command(start, store, landing, collector, polling)
    starting.add_argument(
        "--max-files", type=int, help="the most files that one batch takes"
    )
    starting.add_argument(
        "--max-minutes",
        type=float,
        default=SAFETY_LIMITS.duration / timedelta(minutes=1),
    )
    starting.add_argument(
        "--max-gib", type=float, default=SAFETY_LIMITS.size_bytes / GIB
    )
    starting.add_argument(
        "--no-limits", action="store_true", help="go on until stopped"
    )
    starting.add_argument(
        "--views",
        nargs="+",
        choices=VIEWS,
        default=[],
        help="to keep in step with every batch",
    )
    command(stop, store, collector)
    viewing = command(view, store, polling)
    viewing.add_argument("name", choices=VIEWS)
    viewing.add_argument(
        "--out", required=True, help="the store in which the view is kept"
    )
    viewing.add_argument("--once", action="store_true", help="catch up and end")
    command(jobs)
    running = command(run, store, result)
    running.add_argument("job", choices=catalog.all_jobs(), metavar="JOB")
    running.add_argument(
        "--out",
        help="where a job that writes puts its tables; without it they are not kept",
    )
    running.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the moment to take as now"
    )
    running.add_argument(
        "--set", type=_assignment, action="append", default=[], metavar="NAME=VALUE"
    )
    command(sql, store, result).add_argument("statement")
    command(compact, store)
    return parser
