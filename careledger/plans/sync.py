"""Resumable end-to-end pipeline from the source to the reporting layer."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from careledger.models.marts import MARTS
from careledger.models.raw import RAW_TABLES
from careledger.models.staging import STAGING_MODELS
from careledger.plans.build import BuildResult, get_up_to_date_marts, refresh_warehouse
from careledger.plans.extract import load_raw_tables
from careledger.plans.outcomes import BUILT, SKIPPED, build_outcome_table
from careledger.plans.reporting import (
    EXPORTED_MARTS,
    ReportingLayer,
    get_up_to_date_exports,
    export_marts,
)
from careledger.sources.base import Source
from careledger.storage.files import Folder, Journal
from careledger.storage.tables import StoredTable
from careledger.storage.warehouse import Warehouse, get_table_layer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A numbered sync run. Each table it publishes records the run number and attempt in its version metadata."""

    number: int

    def attempt_that_wrote(self, table: StoredTable) -> int | None:
        """Return the attempt that published the table's current version, or None if this run did not publish it."""
        metadata = table.version().note
        return metadata["attempt"] if metadata.get("run") == self.number else None


@dataclass(frozen=True)
class _SyncProgress:
    """A run's number of attempts that published output, and the tables whose current version it wrote."""

    attempts: int
    loaded: set[str]
    built: set[str]
    exported: set[str]


def get_last_run(warehouse: Warehouse) -> Run:
    """Return the most recently started run, or run number 0 if there is none."""
    return Run(_get_run_journal(warehouse).last_number())


def sync_and_build(
    source: Source, warehouse: Warehouse, layer: ReportingLayer, resume: bool = False
) -> BuildResult:
    """Load and test the five raw tables, build the marts, and export two of them if no mart was skipped.

    Nothing is written unless every required source table is reachable. With `resume`, the last run
    is continued: its published outputs are reused unless an input has since been replaced, and the
    data tests gate the remaining steps as usual.
    Run metadata is committed atomically with each table's data, so an interruption cannot leave them out of sync.
    """
    last_run = get_last_run(warehouse)
    run = last_run if resume and last_run.number else Run(last_run.number + 1)
    progress = _get_sync_progress(run, warehouse, layer)

    pending_tables = [name for name in RAW_TABLES if name not in progress.loaded]
    for name in pending_tables:
        source.check(RAW_TABLES[name].source_table)
    if run != last_run:
        _get_run_journal(warehouse).write(run.number, {"target": warehouse.target})
    run_metadata = {"run": run.number, "attempt": progress.attempts + 1}
    log.info("Run %(run)d, attempt %(attempt)d", run_metadata)

    load_raw_tables(source, warehouse, pending_tables, run_metadata)
    build = refresh_warehouse(
        warehouse,
        run_metadata,
        already_built=get_up_to_date_marts(warehouse, progress.built),
    )
    if build.complete:
        already_exported = progress.exported & get_up_to_date_exports(warehouse, layer)
        export_marts(
            warehouse,
            layer,
            [name for name in EXPORTED_MARTS if name not in already_exported],
            run_metadata,
        )
    return build


def describe_sync(
    warehouse: Warehouse, layer: ReportingLayer, build: BuildResult
) -> DataFrame:
    """Return one row per sync output with its layer, build status and the row count read back from it."""
    statuses = dict.fromkeys([*RAW_TABLES, *STAGING_MODELS], BUILT) | build.marts
    entries = [
        (
            get_table_layer(name),
            name,
            status,
            warehouse.scan_table(name) if status == BUILT else None,
        )
        for name, status in statuses.items()
    ]
    entries += [
        (
            ("export", name, BUILT, layer.mart(name).read())
            if build.complete
            else ("export", name, SKIPPED, None)
        )
        for name in EXPORTED_MARTS
    ]
    return build_outcome_table(
        warehouse.spark, ["layer", "table_name", "status"], entries
    )


def _get_sync_progress(
    run: Run, warehouse: Warehouse, layer: ReportingLayer
) -> _SyncProgress:
    def get_attempt_by_table(
        names: Iterable[str], get_table: Callable[[str], StoredTable]
    ) -> dict[str, int]:
        attempts = {name: run.attempt_that_wrote(get_table(name)) for name in names}
        return {name: attempt for name, attempt in attempts.items() if attempt}

    loaded = get_attempt_by_table(RAW_TABLES, warehouse.stored)
    built = get_attempt_by_table(MARTS, warehouse.stored)
    exported = get_attempt_by_table(EXPORTED_MARTS, layer.mart)
    last_attempt = max([0, *loaded.values(), *built.values(), *exported.values()])
    return _SyncProgress(last_attempt, set(loaded), set(built), set(exported))


def _get_run_journal(warehouse: Warehouse) -> Journal:
    return Journal(Folder(warehouse.spark, f"{warehouse.root}/_runs"))
