"""The declared columns of the practice database's tables, in their order there.

Dates are day numbers (see `careledger.functions.days`), flags are integers and amounts are
floating-point euros. The database enforces no constraints: any value may be null, any key may
repeat and any link may dangle.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    kind.simpleString(): kind
    for kind in (LongType(), IntegerType(), DoubleType(), StringType(), TimestampType())
}


def _schema(columns: str) -> StructType:
    """Build a schema from "name type" pairs. Unlike `StructType.fromDDL`, this needs no session."""
    pairs = (entry.split() for entry in columns.split(","))
    return StructType([StructField(name, _TYPES[kind]) for name, kind in pairs])


# One calendar entry. rez_nr names its prescription.
APPOINTMENTS = _schema("""
    nr bigint, rez_nr bigint, datum int, mit_kurzname string, brutto double, zuzahlung double,
    kennzeichen string, ausgefallen int, multi int, begruendung string, text string, changedate int,
    changetime int, bereitserhalten int, teletherapie int, azhunterbrechung string, dcstatus int
""")

# One member of staff. Other tables name them by kurzname.
EMPLOYEES = _schema("""
    nr bigint, kurzname string, name string, nachname string, vorname string, geschlecht string,
    titel string, namenszusatz string, geburtsdatum int, ik string, abrechnungscode string, rechte int,
    passwort string, praxistermine int, hausbesuche int, wegegelder int, aktiv int, passiv int,
    privat int, porto int, ausgeschieden int, kontonummer string, kreditinstitut string, blz string,
    notiz string, adr_nr bigint, changedate int, changetime int, sollzeit double, qualifikation string,
    arbeitszeit string, ort string, berufsurkunde int
""")

# One prescription for a number of treatments. rec_nummer names its invoice once it is billed.
RECEIPTS = _schema("""
    nr bigint, euro int, art string, datum int, soll int, frequenzvon int, frequenzbis int,
    frequenzok int, ist int, termine int, ausgefallen int, verordnung int, behandlungsbeginn int,
    hausbesuch int, heim int, bericht int, gruppentherapie int, kilometer double, brutto double,
    zuzahlung double, pauschale double, netto double, mwst double, ausfall double, ik string,
    abrechnungscode string, zustand string, voranschlag int, zuz_status string, zuz_datum int,
    zuz_mit_kurzname string, zuz_betrag double, zuz_mahnung int, eigenanteil double, arbeitsunfall int,
    unfalltag int, unfallbetrieb string, bvg int, genehmigungskennzeichen string, genehmigungsdatum int,
    ausland int, ewrch int, pat_name string, pat_geburtsdatum int, pat_versichertennummer string,
    pat_vkgueltigkeit string, pat_vkz string, pat_status string, pat_frei int, pat_freivon int,
    pat_freibis int, dgz_nummer string, dgz_wechsel int, dia_nummer string, dia_diagnose string,
    hmrok int, mit_kurzname string, pat_adr_nr bigint, pat_emp_nr bigint, kas_ik string,
    kas_name string, tar_name string, tar_gueltigkeit int, lta_nummer_0 string, lta_nummer_1 string,
    lta_nummer_2 string, lta_faktor_0 double, lta_faktor_1 double, lta_faktor_2 double,
    lta_weitere string, bet_nummer string, arz_lanr string, arz_nummer string, arz_name string,
    zahlungsart string, erster int, letzter int, changedate int, changetime int, text string,
    beginnok int, fristok int, arok int, icdok int, rec_nummer string, ungeprueft int, docguid string,
    docarchiv int, entlass int, anonym int, zuz_aufforderung int, korrekturnr int,
    verarbeitungskennzeichen string, formular string, hdg_nummer string, ls string, diagnosetext string,
    dringlich int, heilmittelbereich int, scannedheilmittel string, frequenzeinheit string,
    zuz_muendlich int, zuz_exkasso int, zuz_datumexkasso int, ablaufdatum int, lhbbvb int,
    azhversion int, dcstatus int, dcrequested int, dcconfirmed int, dcdeclined int,
    unterschriftarzt int, aenderungen string, langzeit int, kostenzusage int, kostenzusagedatum int
""")

# One invoice. Its key is id; nr is a counter that repeats. Other tables name it by nummer.
INVOICES = _schema("""
    nr bigint, nachberechnung int, nummer string, art string, datum int, von int, bis int,
    emp_nr bigint, kas_ik string, name string, rez_nr bigint, sen_nr bigint, zustand string,
    betrag double, gesamt_0 double, gesamt_1 double, gesamt_2 double, gesamt_3 double,
    mitglied_0 double, mitglied_1 double, mitglied_2 double, mitglied_3 double, familie_0 double,
    familie_1 double, familie_2 double, familie_3 double, rentner_0 double, rentner_1 double,
    rentner_2 double, rentner_3 double, sonstige_0 double, sonstige_1 double, sonstige_2 double,
    sonstige_3 double, ausland_0 double, ausland_1 double, ausland_2 double, ausland_3 double,
    mwst double, rezepte int, faelligkeitsdatum int, mahndatum_0 int, mahndatum_1 int, mahndatum_2 int,
    mahndatum_3 int, eingangsdatum int, teilzahlung double, changedate int, changetime int, id bigint,
    prefix string, stornonummer string, rec_nummer string, abschreibung double, abschreibungsdatum int,
    versendet int, kuerzung double, land string, plz string, ort string, debitor string,
    verarbeitungskennzeichen string
""")

# One billed service of one prescription.
INVOICE_LINES = _schema("""
    nr bigint, rze_nr bigint, euro int, pat_name string, pat_geburtsdatum int, pat_status string,
    rez_nr bigint, lei_nummer string, lta_nummer string, von int, bis int, faktor double, anzahl int,
    brutto double, zuzahlung double, netto double, eigenanteil double, text string, rec_nummer string,
    abrechnungscode string, rez_datum int, kas_ik string, kas_name string, tar_name string,
    dia_diagnose string, pat_versichertennummer string, pat_vkz string, arbeitsunfall int,
    unfalltag int, unfallbetrieb string, pauschale double, zuzpflichtig int, einzelpreis double,
    mwst double, mwstsatz double
""")

# What a change log puts before the columns of its table. change_id gives the true order, op is I, U
# or D, changed_at is the workstation's clock and arrived_at the pull that first brought the change.
CHANGE_HEADER = _schema(
    "change_id bigint, op string, changed_at timestamp, arrived_at timestamp"
)

SNAPSHOT_SCHEMAS = {
    "termin": APPOINTMENTS,
    "mitarbeiter": EMPLOYEES,
    "rezept": RECEIPTS,
    "rechnung": INVOICES,
    "rechnzeile": INVOICE_LINES,
}

SCHEMAS = {
    **SNAPSHOT_SCHEMAS,
    "termin_changes": StructType([*CHANGE_HEADER, *APPOINTMENTS]),
    "rezept_changes": StructType([*CHANGE_HEADER, *RECEIPTS]),
    "rechnung_changes": StructType([*CHANGE_HEADER, *INVOICES]),
    "termin_untyped": StructType(
        [StructField(name, StringType()) for name in APPOINTMENTS.names]
    ),
}

PRIMARY_KEYS = {
    "termin": "nr",
    "mitarbeiter": "nr",
    "rezept": "nr",
    "rechnung": "id",
    "rechnzeile": "nr",
}
