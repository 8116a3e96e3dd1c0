"""Forecast weekly visits per employee for staff planning."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    posexplode,
)

from careledger.checkpoints import materialize_with_counts
from careledger.functions.days import day_number, is_plausible, to_date

HORIZON_WEEKS = 4
ACTIVE_WEEKS = 8
HISTORY_WEEKS = 52

# Rolling weekly means used to adjust the eight-week baseline, as (metric, lookback in weeks).
WINDOW_FEATURES = {
    "last_week": ("visits", 1),
    "last_month": ("visits", 4),
    "last_year": ("visits", HISTORY_WEEKS),
    "lately_booked": ("booked", 2),
}


def appointment_forecast(appointments: DataFrame, start: date) -> DataFrame:
    """Return forecast and actual visits for the four weeks from `start`, per employee active in the prior eight.

    The forecast is an employee's eight-week mean plus a predicted residual. A single regression over all
    employees is fitted to the residuals of rolling-origin backtests, run every four weeks over the full history.
    Data dated on or after `start` is excluded from training.
    """
    examples, counts = materialize_with_counts(
        _build_forecast_examples(appointments, start),
        rehearsed="origin < 0 AND miss != 0",
    )
    forecast = examples.filter("origin = 0")
    if counts["rehearsed"]:
        feature_cols = [
            *WINDOW_FEATURES,
            *(f"{name}_ahead" for name in WINDOW_FEATURES),
            "usual",
        ]
        assemble = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform
        regression = LinearRegression(
            labelCol="miss", fitIntercept=False, regParam=0.01, solver="normal"
        )
        forecast = regression.fit(assemble(examples.filter("origin < 0"))).transform(
            assemble(forecast)
        )
    else:
        forecast = forecast.withColumn("prediction", lit(0.0))
    return forecast.select(
        "employee_short",
        to_date(col("ahead") * 7 + day_number(start)).alias("week_start"),
        "actual_visits",
        greatest(col("usual") + col("prediction"), lit(0.0)).alias("forecast_visits"),
    )


def _build_forecast_examples(appointments: DataFrame, start: date) -> DataFrame:
    """Build one row per active employee, forecast `origin` week (0 is `start`) and number of weeks `ahead`."""
    before_horizon_end = col("datum") < day_number(start) + HORIZON_WEEKS * 7
    weekly_counts = (
        appointments.filter(
            before_horizon_end & is_plausible("datum") & (col("mit_kurzname") != "")
        )
        .groupBy(
            "mit_kurzname", floor((col("datum") - day_number(start)) / 7).alias("week")
        )
        .agg(
            count_if(col("ausgefallen") == 0).alias("visits"),
            count("*").alias("booked"),
        )
    )

    def sum_weeks(metric: str, start_offset: int, end_offset: int) -> Column:
        return expr(
            f"sum(IF(week - origin BETWEEN {start_offset} AND {end_offset}, {metric}, 0))"
        )

    baseline = sum_weeks("visits", -ACTIVE_WEEKS, -1) / ACTIVE_WEEKS
    # Each week is a forecast target for one origin and lookback data for origins in the following year.
    origins = f"sequence(week - pmod(week, {HORIZON_WEEKS}), least(week + {HISTORY_WEEKS}, 0), {HORIZON_WEEKS})"
    return (
        weekly_counts.withColumn("origin", explode(expr(origins)))
        .groupBy(col("mit_kurzname").alias("employee_short"), "origin")
        .agg(
            baseline.alias("usual"),
            *[
                (sum_weeks(metric, -weeks, -1) / weeks - baseline).alias(name)
                for name, (metric, weeks) in WINDOW_FEATURES.items()
            ],
            array(
                *[sum_weeks("visits", ahead, ahead) for ahead in range(HORIZON_WEEKS)]
            ).alias("actual"),
        )
        .filter("usual > 0")
        .select(
            "employee_short",
            "origin",
            "usual",
            *WINDOW_FEATURES,
            posexplode("actual").alias("ahead", "actual_visits"),
        )
        .withColumns(
            {f"{name}_ahead": col(name) * col("ahead") for name in WINDOW_FEATURES}
        )
        .withColumn("miss", col("actual_visits") - col("usual"))
    )
