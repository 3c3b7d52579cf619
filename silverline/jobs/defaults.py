"""Default run parameters of the jobs.

A run's id and clock are arguments everywhere, so results never depend on the
wall clock.  These defaults describe one run just after the last load.
"""

import datetime as dt

RUN_ID = "run_20260201_000000_000000"
NOW = dt.datetime(2026, 2, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2026, 2, 1)
ALERT_THRESHOLD = 95.0
