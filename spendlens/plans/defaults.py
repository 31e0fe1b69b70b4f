"""Parameters of the standard report run.

They stand for what a user would pick in the report form: the analysis
range, the day taken as today, and the end of the drift horizon.
"""

RANGE_FROM = "2025-03-15"
RANGE_TO = "2025-09-20"
AS_OF = "2025-12-10"
DRIFT_TO = "2025-12-31"
# The month judged by models and forecasts made before it, and the day after it.
NEW_MONTH = "2025-12-01"
NEW_MONTH_END = "2026-01-01"
HISTORY_BY = "category"
HISTORY_VALUE = "Food"
OPTIONS_BY = "category"
