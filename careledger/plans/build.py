"""Build models from the raw layer: create staging views, run data quality tests, then build the marts."""

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row

from careledger.models.marts import MARTS
from careledger.models.staging import STAGING_MODELS
from careledger.plans.outcomes import BUILT, SKIPPED, build_outcome_table
from careledger.quality.rules import ERROR, PASS, WARN, quality_report
from careledger.session import run_concurrently, small_scans
from careledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

LOG_LEVELS = {PASS: logging.INFO, WARN: logging.WARNING, ERROR: logging.ERROR}

# The summary depends on the stored treatment fact; the accounting fact can be built in parallel.
TREATMENT_MARTS = ("fct_receipts_to_appointments", "dim_receipts")
ACCOUNTING_MARTS = ("fct_accounting_documents",)


@dataclass(frozen=True)
class BuildResult:
    """Data quality test results and the status of each mart ('built' or 'skipped')."""

    tests: list[Row]
    marts: dict[str, str]

    @property
    def complete(self) -> bool:
        """True if no mart was skipped."""
        return SKIPPED not in self.marts.values()


def refresh_warehouse(
    warehouse: Warehouse,
    note: Mapping[str, Any] | None = None,
    already_built: Collection[str] = (),
) -> BuildResult:
    """Recreate the staging views, test them, and rebuild each mart whose inputs have no errors.

    A skipped mart keeps serving its previous snapshot. Warnings never cause a skip. `note` is stored
    as metadata with each rebuilt mart, and marts in `already_built` are left unchanged.
    """
    create_staging_views(warehouse)
    with small_scans(warehouse.spark):
        tests = quality_report(
            {model: warehouse.scan_table(model) for model in STAGING_MODELS}
        ).collect()
    for test in tests:
        log.log(
            LOG_LEVELS[test.status],
            "Test %s: %s, %d failures",
            _format_test_name(test),
            test.status,
            test.failures,
        )

    blocked_models = {test.model for test in tests if test.status == ERROR}
    for name, mart in MARTS.items():
        if blocked_inputs := blocked_models.intersection(mart.inputs):
            log.error(
                "Skipping %s because of %s", name, ", ".join(sorted(blocked_inputs))
            )
            blocked_models.add(name)

    marts_to_build = MARTS.keys() - blocked_models - set(already_built)
    for name in MARTS.keys() - marts_to_build:
        if warehouse.stored(name).exists():
            warehouse.register(name)
    dependency_chains = [
        [name for name in chain if name in marts_to_build]
        for chain in (TREATMENT_MARTS, ACCOUNTING_MARTS)
    ]
    run_concurrently(
        warehouse.spark,
        *[partial(build_marts, warehouse, chain, note) for chain in dependency_chains],
    )
    return BuildResult(
        tests, {name: SKIPPED if name in blocked_models else BUILT for name in MARTS}
    )


def create_staging_views(
    warehouse: Warehouse, names: Iterable[str] = STAGING_MODELS
) -> None:
    """Create staging views over the raw tables. Defaults to all five models."""

    def create_view(name: str) -> None:
        model = STAGING_MODELS[name]
        warehouse.create_view(name, model.raw_table, model.columns)
        log.info("Defined %s", name)

    run_concurrently(warehouse.spark, *[partial(create_view, name) for name in names])


def build_marts(
    warehouse: Warehouse, names: Iterable[str], note: Mapping[str, Any] | None = None
) -> None:
    """Build and write marts sequentially, recording the input versions of each. Inputs are not tested."""
    for name in names:
        mart = MARTS[name]
        metadata = {**(note or {}), "inputs": _get_input_versions(warehouse, name)}
        warehouse.replace_snapshot(
            name, mart.build(*map(warehouse.scan_table, mart.inputs)), metadata
        )
        log.info("Built %s", name)


def get_up_to_date_marts(warehouse: Warehouse, candidates: Collection[str]) -> set[str]:
    """Return the candidates built from their current input versions whose upstream marts are also in the result."""
    up_to_date: set[str] = set()
    for name, mart in MARTS.items():
        if name in candidates and MARTS.keys() & mart.inputs <= up_to_date:
            if warehouse.stored(name).version().note.get(
                "inputs"
            ) == _get_input_versions(warehouse, name):
                up_to_date.add(name)
    return up_to_date


def describe_build(warehouse: Warehouse, result: BuildResult) -> DataFrame:
    """Return one row per view, test and mart, with its status and row count (failure count for tests)."""
    views = [
        (name, "view", BUILT, warehouse.scan_table(name)) for name in STAGING_MODELS
    ]
    tests = [
        (_format_test_name(test), "test", test.status, test.failures)
        for test in result.tests
    ]
    marts = [
        (name, "table", status, warehouse.scan_table(name) if status == BUILT else None)
        for name, status in result.marts.items()
    ]
    return build_outcome_table(
        warehouse.spark, ["node", "kind", "status"], [*views, *tests, *marts]
    )


def _get_input_versions(warehouse: Warehouse, mart_name: str) -> dict[str, list[str]]:
    """Return the current version's folders for each stored table that a mart reads, directly or through a view."""
    tables = [
        STAGING_MODELS[name].raw_table if name in STAGING_MODELS else name
        for name in MARTS[mart_name].inputs
    ]
    return {table: warehouse.stored(table).version().folders for table in tables}


def _format_test_name(test: Row) -> str:
    return f"{test.model}.{test.column_name}.{test.rule}"
