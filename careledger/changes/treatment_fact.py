"""Incremental refresh of the treatment fact table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from careledger.changes.log import get_latest_upserts, get_unchanged_rows
from careledger.checkpoints import materialize
from careledger.models.marts import (
    TREATMENT_COLUMNS,
    TREATMENT_ORDER,
    fct_receipts_to_appointments,
)
from careledger.models.staging import stg_appointments, stg_receipts
from careledger.operators.lookups import filter_by_keys
from careledger.operators.skew import salted_join
from careledger.session import run_concurrently
from careledger.storage.upserts import DELETED_COLUMN, REVISION_COLUMN, UpsertTable

# High-water mark of an applied change log: its maximum `arrived_at` in microseconds and its row count.
type Position = list[int | None]

_INITIAL_POSITION: Position = [None, 0]
_PAIR_KEY = "pair"


@dataclass(frozen=True)
class LoggedTable:
    """A snapshot keyed by `nr`, and all changes logged since it was taken."""

    snapshot: DataFrame
    log: DataFrame

    def arrivals_after(self, applied_position: Position) -> tuple[DataFrame, Position]:
        """Return the changes after `applied_position` and the log's current position.

        If rows were added at or before that position, such as the rest of a partial extract, return all changes.
        """
        watermark, applied_count = applied_position
        is_new = (
            lit(True)
            if watermark is None
            else col("arrived_at") > timestamp_micros(lit(watermark))
        )
        *position, prior_count = self.log.agg(
            F.max(unix_micros("arrived_at")), count("*"), count_if(~is_new)
        ).first()
        return (
            self.log.filter(is_new) if prior_count == applied_count else self.log
        ), position

    def current_rows(self, join_key: str, key_values: DataFrame) -> DataFrame:
        """Return the current rows whose `join_key` is in `key_values`, which must be distinct."""
        keys = key_values.toDF(join_key)
        changed = salted_join(
            get_latest_upserts(self.log, "nr"),
            keys,
            join_key,
            "left_semi",
            key_rows=self.log,
        )
        unchanged = get_unchanged_rows(
            filter_by_keys(self.snapshot, keys, join_key),
            self.log,
            "nr",
            key_rows=self.snapshot,
        )
        return unchanged.union(changed.selectExpr(*unchanged.columns))


class IncrementalTreatmentFact:
    """An incrementally maintained treatment fact table, equivalent to a full rebuild from the updated sources."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.table = UpsertTable(spark, path, _PAIR_KEY, order=TREATMENT_ORDER)

    def load(self, receipts: DataFrame, appointments: DataFrame) -> None:
        """Build the full fact table from the prescription and appointment snapshots."""
        fact = fct_receipts_to_appointments(
            stg_receipts(receipts), stg_appointments(appointments)
        )
        self.table.load(_with_pair_key(fact), bounded=True)

    def refresh(
        self,
        receipts: LoggedTable,
        appointments: LoggedTable,
        since: datetime | None = None,
    ) -> None:
        """Apply pending changes or, to backfill a period, reprocess those that arrived at or after `since`.

        A prescription change replaces all rows for that prescription; an appointment change replaces only that
        appointment's rows. Rows are recomputed and committed together with the log positions, so a refresh is
        idempotent and safe to restart. A refresh that finds no pending changes writes nothing unless `since` is set.
        """
        version = self.table.storage.version()
        applied_positions = version.note.get("positions", [_INITIAL_POSITION] * 2)
        if since:
            changes = [
                table.log.filter(col("arrived_at") >= since)
                for table in (receipts, appointments)
            ]
            positions = applied_positions
        else:
            changes, positions = map(
                list,
                zip(
                    *map(
                        LoggedTable.arrivals_after,
                        (receipts, appointments),
                        applied_positions,
                    )
                ),
            )
            if positions == applied_positions:
                return
        rows = self._replacements(receipts, appointments, *changes)
        revision = lit(version.number).cast("bigint").alias(REVISION_COLUMN)
        self.table.store(
            rows.select(*TREATMENT_COLUMNS, _PAIR_KEY, revision, DELETED_COLUMN),
            {"positions": positions},
        )

    def read(self) -> DataFrame:
        """Return the current rows of the fact table."""
        return self.table.read().select(*TREATMENT_COLUMNS)

    def _replacements(
        self,
        receipts: LoggedTable,
        appointments: LoggedTable,
        receipt_log: DataFrame,
        appointment_log: DataFrame,
    ) -> DataFrame:
        """Return the recomputed rows and a tombstone for each stale (prescription, appointment) pair."""
        changed_receipts = receipt_log.selectExpr(
            "nr AS receipt_id", "true AS receipt_changed"
        ).distinct()
        changed_appointments = appointment_log.selectExpr(
            "nr AS appointment_id", "true AS appointment_changed"
        ).distinct()

        def flag_stale(rows: DataFrame) -> DataFrame:
            rows = salted_join(rows, changed_receipts, "receipt_id", "left")
            rows = salted_join(rows, changed_appointments, "appointment_id", "left")
            # A row with a null appointment_id is always stale: it exists only while its prescription has no appointments.
            return rows.withColumn(
                "stale",
                coalesce(
                    "receipt_changed", "appointment_changed", isnull("appointment_id")
                ),
            )

        affected_ids = materialize(
            _get_affected_receipts(appointments, receipt_log, appointment_log)
        )
        current = flag_stale(
            stg_appointments(appointments.current_rows("rez_nr", affected_ids))
        )
        stored = flag_stale(
            filter_by_keys(
                self.read().select("receipt_id", "appointment_id"),
                affected_ids,
                "receipt_id",
            )
        )
        # Collapse unchanged rows to one (receipt_id, NULL) pair, which marks the prescription as having appointments.
        existing = stored.selectExpr(
            "receipt_id", "IF(stale, appointment_id, NULL) AS appointment_id", "stale"
        )
        receipt_rows, appointment_rows, existing = run_concurrently(
            self._spark,
            lambda: materialize(
                stg_receipts(receipts.current_rows("nr", affected_ids))
            ),
            lambda: materialize(current.filter("stale")),
            lambda: materialize(_with_pair_key(existing.distinct())),
        )
        rebuilt = _with_pair_key(
            fct_receipts_to_appointments(receipt_rows, appointment_rows)
        ).withColumn(DELETED_COLUMN, lit(False))
        rows = rebuilt.unionByName(
            existing.filter("stale").withColumnRenamed("stale", DELETED_COLUMN),
            allowMissingColumns=True,
        )
        excluded_keys = existing.filter("NOT stale").select(_PAIR_KEY)
        return salted_join(
            rows,
            excluded_keys,
            _PAIR_KEY,
            "left_anti",
            key_rows=_with_pair_key(appointment_rows),
            bounded=True,
        )


def _with_pair_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn(_PAIR_KEY, struct("receipt_id", "appointment_id"))


def _get_affected_receipts(
    appointments: LoggedTable, receipt_log: DataFrame, appointment_log: DataFrame
) -> DataFrame:
    """Return the IDs of prescriptions that changed or were ever referenced by a changed appointment."""
    receipt_refs = appointments.snapshot.select("nr", "rez_nr").union(
        appointments.log.select("nr", "rez_nr")
    )
    parent_ids = filter_by_keys(receipt_refs, appointment_log, "nr").select("rez_nr")
    return (
        parent_ids.union(receipt_log.select("nr"))
        .toDF("receipt_id")
        .dropna()
        .distinct()
    )
