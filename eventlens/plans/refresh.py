"""Resumable full refresh: load the snapshot, then write every report.

Each output is written with the label ``<refresh_id>.<run_number>``. The label is committed
atomically with the data, so the outputs themselves serve as durable checkpoints.
"""

import re
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from eventlens.plans.snapshot import open_snapshot, read_inputs, get_snapshot_tables
from eventlens.plans.studies import SUITES, build_all_suites, count_rows_per_table
from eventlens.session import once, run_concurrently
from eventlens.sources.files import HadoopFolder
from eventlens.sources.stored import StoredTable

STAGES = ("snapshot", *SUITES)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    refresh_id: str,
    stop_after: str | None = None,
) -> DataFrame | None:
    """Refresh every output in ``folder`` under ``refresh_id`` and return the written manifest.

    Rerunning with the same ID rebuilds only incomplete outputs; a new ID rebuilds all of them.
    If ``stop_after`` names one of the :data:`STAGES`, stop after it without writing a manifest.
    """
    if not re.fullmatch(r"[\w-]+", refresh_id, re.ASCII):
        raise ValueError("a refresh id may hold only letters, digits, '_' and '-'")
    if stop_after not in (None, *STAGES):
        raise ValueError(
            f"unknown stage {stop_after!r}; choose from {', '.join(STAGES)}"
        )
    run_by_output = get_completed_outputs(spark, folder, refresh_id)
    run_number = 1 + max(run_by_output.values(), default=0)
    label = f"{refresh_id}.{run_number}"

    def write_pending(
        tables: Mapping[str, StoredTable], build_output: Callable[[str], DataFrame]
    ) -> None:
        def write(name: str) -> None:
            tables[name].replace(build_output(name), label)
            run_by_output[name] = run_number

        run_concurrently(
            spark,
            *[partial(write, name) for name in tables if name not in run_by_output],
        )

    get_inputs = once(lambda: read_inputs(spark, data_dir)._asdict())
    write_pending(get_snapshot_tables(spark, folder), lambda name: get_inputs()[name])
    if stop_after == "snapshot":
        return None

    snapshot = open_snapshot(spark, folder)
    reports: dict[str, StoredTable] = {}
    for stage, suite in build_all_suites(snapshot.events, snapshot.users).items():
        reports |= {name: StoredTable(spark, f"{folder}/{name}") for name in suite}
        write_pending(reports, lambda name: suite[name]())
        if stop_after == stage:
            return None

    outputs = snapshot._asdict() | {
        name: table.read() for name, table in reports.items()
    }
    run_lookup = map_from_arrays(
        lit(list(run_by_output)), lit(list(run_by_output.values()))
    )
    row_counts = count_rows_per_table(outputs, "output_name")
    manifest = StoredTable(spark, f"{folder}/manifest")
    manifest.replace(
        row_counts.withColumn("written_in_run", run_lookup[col("output_name")]), label
    )
    return manifest.read()


def get_completed_outputs(
    spark: SparkSession, folder: str, refresh_id: str
) -> dict[str, int]:
    """Map each output completed by this refresh to the number of the run that wrote it."""
    run_by_output = {}
    for name in HadoopFolder(spark, folder).names():
        stored_refresh_id, _, run_number = (
            StoredTable(spark, f"{folder}/{name}").label() or ""
        ).partition(".")
        if stored_refresh_id == refresh_id:
            run_by_output[name] = int(run_number)
    return run_by_output
