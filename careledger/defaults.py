"""Default date parameters for the built-in queries.

Queries never read the system clock, so results are reproducible regardless of the run date.
"""

from datetime import date

REPORTING_DATE = date(2024, 10, 15)
HISTORY_START = date(2021, 1, 1)
AVERAGE_VALUE_SINCE = date(2024, 1, 1)
RETENTION_CUT_OFF = date(2022, 1, 1)

CANCELLATION_SCORING_START = date(2024, 4, 1)
PAYMENT_SCORING_START = date(2024, 1, 1)
FORECAST_START = date(2024, 9, 2)
