"""Command-line interface. Every command exits with 0 on success and 1 otherwise."""

import logging
import sys
import time
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from cellferry.jobs.compaction import compact
from cellferry.jobs.delivery import put_probe
from cellferry.jobs.repair import verify, verify_copied
from cellferry.jobs.requests import (
    CopyCommand,
    InvalidCommandLineError,
    run_command_line,
)
from cellferry.plans.families import FamilySettings
from cellferry.queries.catalog import get_builtin_queries
from cellferry.settings import HOME
from cellferry.sources.parts import publish
from cellferry.sources.stores import Store

USAGE = f"""\
usage: cellferry copy [OPTION...] --new.name=TARGET SOURCE
       cellferry clone SOURCE TARGET          make a writable working copy of a table
       cellferry probe TABLE                  write one cell and read it back
       cellferry verify SOURCE TARGET REPORT  compare two tables, list differing keys in REPORT
       cellferry check REPORT [OPTION...] --new.name=TARGET SOURCE
                                              check a copy under its options, list differing cells
       cellferry compact TABLE REPORT         rewrite a table as one load, within its families' limits
       cellferry query NAME RESULT            run a ready-made query and write its rows to RESULT
       cellferry queries                      list the ready-made queries

Tables are named within the folder that the Spark setting {HOME} gives
(by default the working directory). Copy, verify and check also take absolute paths, and
the names of tables in the session's catalog.

Options of copy:
  --new.name=TABLE     table to write; it is created if missing
  --zk.quorum=HOSTS    write into the store of the cluster with this address
  --peer.adr=ADDRESS   the same, as HOSTS:PORT:/PATH, or the URI of that store
  --startrow=KEY       first row key to copy
  --stoprow=KEY        first row key not to copy
  --starttime=MS       first timestamp to copy, in epoch milliseconds
  --endtime=MS         first timestamp not to copy; needs --starttime
  --families=A,B:C     copy only families A and B, and call B by the name C
  --versions=N         newest versions to copy per column (default 1)
  --all.cells          carry delete markers and deleted cells along
  --salt.bytes=N       put N bytes (1 to 4) of each key's CRC-32 in front of it
  --region.split=N     cut each region N times, and write files per piece, batch and server
  --ranged.files       give each written file its own range of families and keys
"""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cellferry").setLevel(logging.INFO)
    try:
        return 0 if _run(list(sys.argv[1:] if argv is None else argv)) else 1
    except InvalidCommandLineError as error:
        print(f"cellferry: {error}\n\n{USAGE}", file=sys.stderr)
    except (OSError, LookupError, ValueError, PySparkException, Py4JJavaError) as error:
        print(f"cellferry: {error}", file=sys.stderr)
    return 1


def _run(argv: list[str]) -> bool:
    match argv:
        case ["copy", *args]:
            counters = run_command_line(_get_home_store(), args).counters
            print(f"{counters.row_keys} rows, {counters.cells} cells")
        case ["clone", source, target]:
            store = _get_home_store()
            store.table(source).working_copy(store.locate(target))
        case ["probe", table]:
            return put_probe(_get_home_store().table(table)).count() == 1
        case ["verify", source, target, report]:
            store = _get_home_store()
            return verify(
                store.find(source).read(),
                store.find(target).read(),
                store.locate(report),
            ).passed
        case ["check", report, *args]:
            store = _get_home_store()
            command = CopyCommand.parse(store, args)
            return verify_copied(
                command.source.read(),
                command.target.read(),
                command.options,
                store.locate(report),
            ).passed
        case ["compact", table, report]:
            store = _get_home_store()
            now_ms = time.time_ns() // 1_000_000
            compaction = compact(
                store.table(table),
                FamilySettings.of(store.families(table)),
                now_ms,
                store.locate(report),
            )
            print(f"{compaction.load.counters.cells} cells kept")
        case ["query", name, output_path] if name in get_builtin_queries():
            store = _get_home_store()
            result_df = get_builtin_queries()[name](store.spark, store.root.path)
            print(publish(result_df, store.locate(output_path)).folder)
        case ["queries"]:
            for name, query in get_builtin_queries().items():
                print(f"{name}: {query.__doc__.splitlines()[0]}")
        case _:
            raise InvalidCommandLineError("usage", "unknown command")
    return True


def _get_home_store() -> Store:
    spark = SparkSession.builder.getOrCreate()
    return Store(spark, spark.conf.get(HOME, "."))
