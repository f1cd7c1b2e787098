"""Default parameters of the ready-made jobs in ``cardlake.plans.queries``."""

import datetime as dt

# Reporting period used when a job is run without one: the calendar year 2025.
PERIOD_START = dt.datetime(2025, 1, 1)
PERIOD_END = dt.datetime(2026, 1, 1)
PERIOD_LABEL = "2025"
# Past date for the "as it stood" reports over the response archive.
AS_OF = dt.date(2025, 6, 30)
# Audit sampling.
AUDIT_FRACTION = 0.01
AUDIT_SEED = 7
# Card image file written per login.
CARD_FILE_NAME = "stats-card.svg"
