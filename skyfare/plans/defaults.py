"""Fixed run parameters of the stock reports, so their output is reproducible.

A deployment passes its own run time and batch id to the job functions; the
report entry points use these values.
"""

from __future__ import annotations

import datetime as dt

DEFAULT_RUN_TS = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_BATCH_ID = "manual__2026-01-01T00:00:00+00:00"
