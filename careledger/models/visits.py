"""Visit filters and the prescription-to-patient mapping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from careledger.functions.days import is_plausible


def visits(appointments: DataFrame) -> DataFrame:
    """Return non-cancelled appointments with a plausible date, exposing `day` and `receipt_id` columns."""
    attended = appointments.filter((col("ausgefallen") == 0) & is_plausible("datum"))
    return attended.withColumnsRenamed({"datum": "day", "rez_nr": "receipt_id"})


def filter_prescribed_visits(appointments: DataFrame) -> DataFrame:
    """Return visits that reference a prescription, whether or not it still exists."""
    return visits(appointments).filter(col("receipt_id") != 0)


def map_receipts_to_patients(receipts: DataFrame) -> DataFrame:
    """Map each `receipt_id` that has a patient to one `patient_id`, taking the minimum if its rows conflict."""
    valid_receipts = receipts.filter((col("pat_adr_nr") != 0) & col("nr").isNotNull())
    return valid_receipts.groupBy(col("nr").alias("receipt_id")).agg(
        F.min("pat_adr_nr").alias("patient_id")
    )
