"""Test model accuracy on held-out data and check for data leakage."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from careledger.care.patients import approx_distinct_patients
from careledger.learning import queries
from careledger.learning.reasons import classify_reasons
from careledger.learning.risk import with_target_encoding
from tests.messy import generate_messy_tables
from tests.oracle import assert_matches_sql
from tests.tables import day, make_dataframe, collect_row_counts, write_tables


@pytest.fixture(scope="module")
def history(samples):
    return str(samples / "sf0.1")


def area_under_curve(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_cancellation_risk_holdout_auc_and_calibration(spark, history):
    scored_pdf = queries.cancellation_risk(spark, history).toPandas()
    assert area_under_curve(scored_pdf.was_cancelled, scored_pdf.risk) > 0.68
    assert scored_pdf.risk.mean() == pytest.approx(
        scored_pdf.was_cancelled.mean(), abs=0.01
    )


def test_late_payment_risk_holdout_auc_and_calibration(spark, history, tmp_path):
    scored_pdf = queries.late_payment_risk(
        spark, history, model_path=f"{tmp_path}/model"
    ).toPandas()
    assert area_under_curve(scored_pdf.was_late, scored_pdf.risk) > 0.72
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.was_late.mean(), abs=0.02)
    assert (tmp_path / "model" / "metadata").exists()


def test_cancellation_risk_scores_messy_data_without_target_leakage(
    spark, messy, tmp_path
):
    scored_df = queries.cancellation_risk(spark, messy)
    expected_sql = f"""
        SELECT nr AS appointment_id, DATE '1801-01-01' + datum AS appointment_date, ausgefallen <> 0 AS was_cancelled
        FROM termin WHERE ausgefallen IS NOT NULL AND datum BETWEEN {day("2024-04-01")} AND {day("2024-10-15")}
    """
    assert_matches_sql(
        scored_df.where("risk BETWEEN 0 AND 1").drop("risk"), expected_sql, messy
    )

    tables = generate_messy_tables(seed=1)
    for row in tables["termin"]:
        if row["datum"] == day("2024-10-15") and row["ausgefallen"] is not None:
            row["ausgefallen"] = 1
    rescored_df = queries.cancellation_risk(spark, write_tables(tmp_path, **tables))
    assert sorted(rescored_df.toPandas().risk) == pytest.approx(
        sorted(scored_df.toPandas().risk)
    )


def test_late_payment_risk_scores_messy_data_without_leaking_future_payments(
    spark, messy, tmp_path
):
    scored_df = queries.late_payment_risk(spark, messy)
    expected_sql = """
        SELECT id AS invoice_id, DATE '1801-01-01' + faelligkeitsdatum AS due_date,
            coalesce(eingangsdatum, 0) = 0 OR eingangsdatum > faelligkeitsdatum AS was_late
        FROM rechnung
        WHERE round(betrag, 4) > 0 AND zustand IS DISTINCT FROM 'S' AND due_date BETWEEN '2024-01-01' AND '2024-10-14'
    """
    assert_matches_sql(
        scored_df.where("risk BETWEEN 0 AND 1").drop("risk"), expected_sql, messy
    )

    tables = generate_messy_tables(seed=1)
    for row in tables["rechnung"]:
        if (row["faelligkeitsdatum"] or 0) >= day("2024-01-01"):
            row["eingangsdatum"] = 0
    rescored_df = queries.late_payment_risk(spark, write_tables(tmp_path, **tables))
    assert sorted(rescored_df.toPandas().risk) == pytest.approx(
        sorted(scored_df.toPandas().risk)
    )


def test_target_encoding_uses_only_prior_days_for_hot_and_regular_keys(
    spark, as_if_large
):
    rng = random.Random(0)
    keys = [None, *[1] * 30, *range(2, 60)]
    labels = [True, False, False, None]
    rows = [
        (rng.choice(keys), rng.randrange(12), rng.choice(labels)) for _ in range(400)
    ]

    def encode(key, cutoff_day):
        prior_labels = [
            label
            for k, row_day, label in rows
            if key is not None and k == key and row_day < cutoff_day
        ]
        return (
            round(
                (
                    np.log1p(prior_labels.count(True) / 1)
                    - np.log1p(prior_labels.count(False) / 3)
                )
                * 4
            )
            / 4
        )

    examples_df = spark.createDataFrame(rows, "key int, day int, outcome boolean")
    encoded_df = with_target_encoding(
        examples_df, "key", examples_df.outcome, usual_rate=0.25, usual_weight=4
    )
    assert collect_row_counts(encoded_df) == Counter(
        (key, row_day, label, encode(key, row_day)) for key, row_day, label in rows
    )


def test_forecast_beats_eight_week_mean_baseline(spark, history):
    forecast_pdf = queries.appointment_forecast(spark, history).toPandas()
    appointments_df = spark.read.parquet(f"{history}/termin.parquet")
    recent_df = appointments_df.where(
        f"ausgefallen = 0 AND datum BETWEEN {day('2024-07-08')} AND {day('2024-09-01')}"
    )
    means = {
        name: visits / 8
        for name, visits in recent_df.groupBy("mit_kurzname").count().collect()
        if name
    }

    assert len(forecast_pdf) == 4 * len(means)
    squared_error = (
        (forecast_pdf.forecast_visits - forecast_pdf.actual_visits) ** 2
    ).sum()
    assert (
        squared_error
        < 0.95
        * (
            (forecast_pdf.employee_short.map(means) - forecast_pdf.actual_visits) ** 2
        ).sum()
    )


def test_forecast_ignores_data_in_forecast_horizon(spark, messy, tmp_path):
    past_rows = [
        row
        for row in generate_messy_tables(seed=1)["termin"]
        if (row["datum"] or 0) < day("2024-09-02")
    ]
    full_pdf, past_only_pdf = (
        queries.appointment_forecast(spark, source_dir)
        .orderBy("employee_short", "week_start")
        .toPandas()
        for source_dir in (messy, write_tables(tmp_path, termin=past_rows))
    )
    assert full_pdf.actual_visits.any() and not past_only_pdf.actual_visits.any()
    assert list(full_pdf.forecast_visits) == pytest.approx(
        list(past_only_pdf.forecast_visits)
    )
    assert (full_pdf.forecast_visits >= 0).all()


def test_forecast_trains_on_full_history(spark, tmp_path):
    def make_visits(start_date: str, weekly_counts: list[int]) -> list[dict]:
        days = [
            day(start_date) + 7 * week
            for week, count in enumerate(weekly_counts)
            for _ in range(count)
        ]
        return [
            {"mit_kurzname": "AA", "ausgefallen": 0, "datum": day_number}
            for day_number in days
        ]

    recent_rows = make_visits("2024-04-15", [5, 9, 4, 7] * 5)
    old_rows = make_visits("2021-03-01", [*range(1, 25)])
    recent_only_pdf, full_pdf = (
        queries.appointment_forecast(
            spark, write_tables(tmp_path / str(len(rows)), termin=rows)
        ).toPandas()
        for rows in (recent_rows, recent_rows + old_rows)
    )
    assert (
        abs(recent_only_pdf.forecast_visits.sum() - full_pdf.forecast_visits.sum())
        > 0.1
    )


def test_saved_model_scores_new_invoices_without_retraining(spark, messy, tmp_path):
    model_path = tmp_path / "model"
    queries.late_payment_risk(spark, messy, model_path=str(model_path))
    model_files = sorted(model_path.rglob("*"))
    new_source_dir = write_tables(
        tmp_path / "later",
        rechnung=[{"id": 1, "betrag": 9.0, "faelligkeitsdatum": day("2024-05-01")}],
    )
    (prediction,) = queries.late_payment_risk(
        spark, new_source_dir, model_path=str(model_path)
    ).collect()
    assert (
        prediction.risk != pytest.approx(0.5)
        and sorted(model_path.rglob("*")) == model_files
    )


def test_forecast_falls_back_to_mean_without_history(spark, tmp_path):
    visit = {"mit_kurzname": "AA", "ausgefallen": 0, "datum": day("2024-09-01")}
    forecast_df = queries.appointment_forecast(
        spark, write_tables(tmp_path, termin=[visit] * 4)
    )
    assert sorted(collect_row_counts(forecast_df)) == [
        ("AA", date(2024, 9, monday), 0, 0.5) for monday in (2, 9, 16, 23)
    ]


def test_patient_segments_form_compact_clusters(spark, history):
    patients_pdf = queries.patient_segments(spark, history).toPandas()
    features = np.c_[
        np.log(patients_pdf.appointments),
        patients_pdf.cancelled_share,
        patients_pdf.days_since_last,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[patients_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == patients_pdf.segment).mean() > 0.98
    assert (
        squared_distances[np.arange(len(features)), patients_pdf.segment].sum()
        < 0.42 * (features**2).sum()
    )


def test_segment_features_match_sql_on_messy_data(spark, messy):
    expected_sql = """
        SELECT patient_id, count(*) AS appointments, avg((ausgefallen <> 0)::INT) AS cancelled_share,
            81737 - max(datum) AS days_since_last
        FROM termin
        JOIN (SELECT nr AS rez_nr, min(pat_adr_nr) AS patient_id FROM rezept WHERE pat_adr_nr <> 0 GROUP BY nr)
            USING (rez_nr)
        WHERE ausgefallen IS NOT NULL AND datum BETWEEN 70000 AND 81737
        GROUP BY patient_id
    """
    segments_df = queries.patient_segments(spark, messy).where(
        "segment BETWEEN 0 AND 4"
    )
    assert_matches_sql(segments_df.drop("segment"), expected_sql, messy)


def test_detects_injected_billing_anomalies(spark, tmp_path):
    def make_line(line_id, service="speech", diagnosis="voice", price=50.0, quantity=6):
        values = {
            "lei_nummer": service,
            "dia_diagnose": diagnosis,
            "einzelpreis": price,
            "anzahl": quantity,
        }
        return {"nr": line_id, "tar_name": "T", **values}

    normal = [make_line(0, quantity=6 + n % 5) for n in range(100)] + [
        make_line(0, "massage", "back", 20.0)
    ] * 100
    edge_cases = [
        make_line(0, quantity=-6),
        make_line(0, price=None, quantity=0),
        make_line(0, None, None),
        {},
    ]
    anomalies = [
        make_line(1, price=500.0),
        make_line(2, price=5.0),
        make_line(3, quantity=60),
        make_line(4, diagnosis="back"),
    ]
    scored_df = queries.billing_anomalies(
        spark, write_tables(tmp_path, rechnzeile=normal + edge_cases + anomalies)
    )

    assert scored_df.where("anomaly_score >= 0").count() == 208
    flagged_df = scored_df.where("anomaly_score >= 1").select(
        "invoice_line_item_id", "review_reason", "excess_value"
    )
    assert sorted(collect_row_counts(flagged_df)) == [
        (1, "price", 2700),
        (2, "price", -270),
        (3, "quantity", 0),
        (4, "service", 0),
    ]


def test_classify_reasons_handles_spelling_variants(spark):
    # The reason texts and their typos are synthetic test data.
    reasons_by_group = {
        "illness": [
            "KRANK ",
            "erkältet",
            "erkältet",
            "erkaeltet",
            "Pat. erkrankt",
            "krnak",
            "Fiber",
            "Magendarminfekt",
        ],
        "family": [
            "Kind krank",
            "krankes Kind",
            "Fieber bei der Tochter",
            "keine Kinderbetreuung",
        ],
        "practice": ["Mitarbeiter krank", "Erkrankung der Therapeutin"],
        "not_covered": ["Krankenkasse lehnt ab"],
        "treatment_ended": ["Krankengymnastik beendet"],
        "work": ["muss länger arbeiten", "Spätschicht"],
        "inpatient_stay": ["im Krankenhaus", "in Reha."],
        "no_show": ["n. ersch.", "Termin vergessen!"],
        "holiday": ["x " * 3000 + "Urlaub"],
        "transport": [
            "Stau",
            "Züge fallen aus",
            "auf dem Weg von der Arbeit mit dem Auto im Stau",
        ],
        "other": ["Stand", "kurz", "Schulter", "Krankenschein fehlt", "Automat defekt"],
        "not_given": ["", " ", "?"],
    }
    expected = {
        text: group for group, texts in reasons_by_group.items() for text in texts
    }
    cancelled = [{"ausgefallen": 1, "begruendung": text} for text in [*expected, None]]
    result_df = classify_reasons(
        make_dataframe(
            spark, "termin", [*cancelled, {"ausgefallen": 0, "begruendung": "held"}]
        )
    )
    assert {row.reason: row.reason_group for row in result_df.collect()} == expected


def test_reason_groups_reconcile_with_total_cancellations(spark, messy):
    totals_df = queries.cancellation_reason_groups(spark, messy).selectExpr(
        "sum(cancellations) AS n", "CAST(sum(lost_value) AS DECIMAL(38, 4)) AS value"
    )
    expected_sql = "SELECT count(*) AS n, sum(brutto::DECIMAL(10, 4)) AS value FROM termin WHERE ausgefallen <> 0"
    assert_matches_sql(totals_df, expected_sql, messy)


def test_approx_distinct_patients_is_accurate_above_sketch_size_and_ignores_duplicates(
    spark,
):
    receipts_df = spark.range(1, 100_001).selectExpr(
        "id AS nr", "id AS pat_adr_nr", "'K' AS art"
    )
    appointments_df = receipts_df.selectExpr(
        "nr AS rez_nr", "0 AS ausgefallen", f"{day('2024-01-05')} AS datum"
    )
    baseline = collect_row_counts(
        approx_distinct_patients(receipts_df, appointments_df)
    )
    assert [estimate for _, _, estimate in baseline] == pytest.approx(
        [100_000] * 3, rel=0.03
    )
    assert (
        collect_row_counts(
            approx_distinct_patients(
                receipts_df.union(receipts_df).repartition(3), appointments_df
            )
        )
        == baseline
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.cancellation_risk,
        queries.late_payment_risk,
        queries.appointment_forecast,
        queries.patient_segments,
        queries.billing_anomalies,
        queries.cancellation_reason_groups,
    ],
)
def test_empty_tables_give_empty_results(spark, empty, query):
    assert query(spark, empty).count() == 0
