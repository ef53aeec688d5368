"""Spark session settings that must not affect job results."""

from quotemill.operators.sizes import ROWS_PER_TASK_SETTING

# Lower the hot-key threshold so that small inputs exercise the skew-handling plans.
SMALL_TASK_SETTINGS = {ROWS_PER_TASK_SETTING: "40"}

# A time zone with a half-hour UTC offset and its own DST transitions.
NON_UTC_SETTINGS = {"spark.sql.session.timeZone": "America/St_Johns"}

NON_ANSI_SETTINGS = {"spark.sql.ansi.enabled": "false"}
