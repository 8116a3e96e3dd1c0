"""Entry points for running the data tests and audits on a folder of source tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from careledger.checkpoints import create_work_folder
from careledger.defaults import REPORTING_DATE
from careledger.models.direct import read_staging_model
from careledger.models.staging import STAGING_MODELS
from careledger.quality import audits, disclosure, profiling, release, rules
from careledger.sources.parquet import read_snapshot, read_table, read_tables
from careledger.storage.tables import StoredTable

log = logging.getLogger(__name__)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values that fail a uniqueness test, with their occurrence counts."""
    return rules.find_duplicate_keys(_read_staging_models(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows with a null key in each staging model. Use `rows_without_key` to inspect them."""
    return rules.count_null_keys(_read_staging_models(spark, folder))


def rows_without_key(
    spark: SparkSession, folder: str, model: str = "stg_employees"
) -> DataFrame:
    """Return the rows of a staging model that fail its not-null test."""
    return rules.check_not_null(
        read_staging_model(spark, folder, model), STAGING_MODELS[model].key
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run all eleven data tests and report each one's status: pass, warn or error."""
    return rules.quality_report(_read_staging_models(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the nulls, placeholders, max length and cardinality of every source column."""
    return profiling.column_profile(read_snapshot(spark, folder))


def date_sentinel_audit(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count sentinel and implausible day numbers in every date column that staging decodes."""
    return profiling.date_sentinel_audit(read_snapshot(spark, folder), as_of)


def orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report orphaned foreign keys in the source tables, which the marts silently drop."""
    return audits.orphan_report(read_snapshot(spark, folder))


def duplicate_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate appointments and the amount by which they overstate revenue."""
    return audits.duplicate_appointments(read_table(spark, folder, "termin"))


def dunning_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often reminder dates are in the wrong slots and how staging repairs them."""
    return audits.dunning_repair_audit(read_table(spark, folder, "rechnung"))


def clear_name_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find records that would leak a patient's name into the warehouse in cleartext."""
    return disclosure.clear_name_audit(
        *read_tables(spark, folder, "rezept", "rechnung")
    )


def reidentification_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many pseudonymised patients are identifiable from the quasi-identifiers on their invoice lines."""
    return disclosure.reidentification_risk(read_table(spark, folder, "rechnzeile"))


def release_research_extract(
    spark: SparkSession,
    folder: str,
    destination: str | None = None,
    k: int = release.MIN_GROUP_SIZE,
) -> DataFrame:
    """Write billed services for external analysts, generalised so that at least `k` patients share each profile."""
    extract_df, suppressed_count = release.build_research_extract(
        read_table(spark, folder, "rechnzeile"), k
    )
    log.info("Withheld %d invoice lines", suppressed_count)
    return StoredTable(
        spark, destination or create_work_folder(spark, "release")
    ).overwrite(extract_df, {"withheld": suppressed_count})


def _read_staging_models(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {model: read_staging_model(spark, folder, model) for model in STAGING_MODELS}
