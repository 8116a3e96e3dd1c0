"""The staging layer: raw tables with English column names and proper types. No rows are dropped or merged."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from careledger.functions import sql
from careledger.functions.days import FIRST_PLAUSIBLE_DAY
from careledger.functions.dunning import REMINDER_SLOTS
from careledger.functions.values import COUNTRY_CODES


@dataclass(frozen=True)
class StagingModel:
    """A view over one raw table. `columns` maps names to SQL expressions, and `key` is the intended primary key.

    The warehouse view and the DataFrame function share this definition.
    """

    raw_table: str
    key: str
    columns: Mapping[str, str]

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Apply the model's column expressions to any DataFrame with the raw table's columns."""
        return raw_df.selectExpr(*sql.select_list(self.columns))


APPOINTMENTS = StagingModel(
    raw_table="raw_appointments",
    key="appointment_id",
    columns={
        "appointment_id": "nr",
        "receipt_id": "rez_nr",
        "appointment_date": sql.day_to_date("datum", min_valid=FIRST_PLAUSIBLE_DAY),
        "employee_short": "mit_kurzname",
        "appointment_type": "kennzeichen",
        "is_cancelled": sql.flag("ausgefallen"),
        "is_multi": sql.flag("multi"),
        "comment": sql.blank_to_null("begruendung"),
        "updated_at": sql.day_to_date("changedate"),
        "gross_value": sql.amount("brutto"),
        "supplementary_value": sql.amount("zuzahlung"),
    },
)

EMPLOYEES = StagingModel(
    raw_table="raw_employees",
    key="employee_id",
    columns={
        "employee_id": "nr",
        "employee_short": "kurzname",
        "employee_name": "name",
        "employee_lastname": "nachname",
        "employee_firstname": sql.blank_to_null("vorname"),
        "employee_sex": sql.blank_to_null("geschlecht"),
        "employee_dismissed": sql.flag("ausgeschieden"),
        "updated_at": sql.day_to_date("changedate"),
    },
)

RECEIPTS = StagingModel(
    raw_table="raw_receipts",
    key="receipt_id",
    columns={
        "receipt_id": "nr",
        "invoice_number": sql.blank_to_null("rec_nummer"),
        "is_euro": sql.flag("euro"),
        "receipt_type": "art",
        "receipt_date": sql.day_to_date("datum"),
        "number_of_treatments": "soll",
        "number_of_appointments": "termine",
        "number_of_cancellations": "ausgefallen",
        "prescription_number": "verordnung",
        "treatment_start": sql.day_to_date("behandlungsbeginn"),
        "is_house_call": sql.flag("hausbesuch"),
        "is_retirement_home": sql.flag("heim"),
        "report": "bericht",
        "is_group_therapy": sql.flag("gruppentherapie"),
        "kilometers": sql.amount("kilometer"),
        "gross_amount": sql.amount("brutto"),
        "supplementary_payment": sql.amount("zuzahlung"),
        "flat_rate": sql.amount("pauschale"),
        "net_amount": sql.amount("netto"),
        "vat": sql.amount("mwst"),
        "cancellation": sql.amount("ausfall"),
        "supplementary_payment_status": "zuz_status",
        "supplementary_payment_date": sql.day_to_date("zuz_datum"),
        "supplementary_payment_employee_short": "zuz_mit_kurzname",
        "supplementary_payment_amount": "zuz_betrag",
        "supplementary_payment_reminder": "zuz_mahnung",
        "own_share": "eigenanteil",
        "employee_short": "mit_kurzname",
        "insurance_ik": sql.blank_to_null("kas_ik"),
        "insurance_name": sql.blank_to_null("kas_name"),
        "updated_at": sql.day_to_date("changedate"),
    },
)

_REMINDER_DAYS = sql.repaired_reminder_days(REMINDER_SLOTS)

INVOICES = StagingModel(
    raw_table="raw_invoices",
    key="invoice_id",
    columns={
        "invoice_id": "id",
        "invoice_number": "nummer",
        "cancellation_invoice_number": sql.blank_to_null("stornonummer"),
        "subsequent_billing": sql.flag("nachberechnung"),
        "receipt_id": "rez_nr",
        "delivery_id": "sen_nr",
        "invoice_date": sql.day_to_date("datum"),
        "invoice_valid_from": sql.day_to_date("von"),
        "invoice_valid_to": sql.day_to_date("bis"),
        "due_date": sql.day_to_date("faelligkeitsdatum"),
        "first_dunning_date": sql.day_to_date(_REMINDER_DAYS[0]),
        "second_dunning_date": sql.day_to_date(_REMINDER_DAYS[1]),
        "third_dunning_date": sql.day_to_date(_REMINDER_DAYS[2]),
        "receipt_date": sql.day_to_date("eingangsdatum", missing=0),
        "updated_at_date": sql.day_to_date("changedate", missing=0),
        "recipient_id": "emp_nr",
        "invoice_recipient_type": "art",
        "ik_number": sql.blank_to_null("kas_ik"),
        "recipient_name": "name",
        "recipient_country_code": sql.label("land", COUNTRY_CODES),
        "recipient_postal_code": "plz",
        "recipient_city": "ort",
        "invoice_status": "zustand",
        "sent": sql.flag("versendet", default=False),
        "total_gross": sql.amount("betrag"),
        "total_vat": sql.amount("mwst"),
        "partial_payment": sql.amount("teilzahlung", zero_is_null=True),
        "deduction": sql.amount("kuerzung"),
    },
)

INVOICE_LINES = StagingModel(
    raw_table="raw_invoice_line_items",
    key="invoice_line_item_id",
    columns={
        "invoice_line_item_id": "nr",
        "invoice_number": "rec_nummer",
        "receipt_id": "rez_nr",
        "patient_name": "pat_name",
        "patient_year_of_birth": "pat_geburtsjahr",
        "patient_age": sql.age(sql.day_to_date("rez_datum"), "pat_geburtsjahr"),
        "patient_status": sql.blank_to_null("pat_status"),
        "receipt_from": sql.day_to_date("von"),
        "receipt_to": sql.day_to_date("bis"),
        "text": "text",
        "billing_code": sql.blank_to_null("abrechnungscode"),
        "invoice_date": sql.day_to_date("rez_datum"),
        "ik_number": sql.blank_to_null("kas_ik"),
        "insurance_name": sql.blank_to_null("kas_name"),
        "tariff_name": "tar_name",
        "diagnosis": sql.blank_to_null("dia_diagnose"),
        "work_accident": sql.flag("arbeitsunfall"),
        "faktor": sql.amount("faktor"),
        "number_of_line_items": "anzahl",
        "total_gross": sql.amount("brutto"),
        "supplement": sql.amount("zuzahlung"),
        "total_net": sql.amount("netto"),
        "own_share": sql.amount("eigenanteil"),
        "flat_rate": sql.amount("pauschale"),
    },
)

STAGING_MODELS = {
    "stg_appointments": APPOINTMENTS,
    "stg_employees": EMPLOYEES,
    "stg_receipts": RECEIPTS,
    "stg_invoices": INVOICES,
    "stg_invoice_line_items": INVOICE_LINES,
}


def stg_appointments(raw_df: DataFrame) -> DataFrame:
    """Stage appointments without their notes. Placeholder appointment dates become null."""
    return APPOINTMENTS.clean(raw_df)


def stg_employees(raw_df: DataFrame) -> DataFrame:
    """Stage employees without passwords or bank details."""
    return EMPLOYEES.clean(raw_df)


def stg_receipts(raw_df: DataFrame) -> DataFrame:
    """Stage prescriptions without patient or doctor columns.

    `invoice_number` is null until the prescription is billed, and unset dates decode to 1801-01-01.
    """
    return RECEIPTS.clean(raw_df)


def stg_invoices(raw_df: DataFrame) -> DataFrame:
    """Stage invoices and repair their reminder dates. `receipt_date` is the date the payment was received."""
    return INVOICES.clean(raw_df)


def stg_invoice_line_items(raw_df: DataFrame) -> DataFrame:
    """Stage invoice lines and derive the patient's age. `invoice_date` is the date of the line's prescription."""
    return INVOICE_LINES.clean(raw_df)
