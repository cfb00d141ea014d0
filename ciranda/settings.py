"""Business defaults. Jobs take them as keyword arguments, so a run can override them."""

from datetime import date

# Default business date and report month. Jobs never read the system clock,
# so every run is reproducible.
RUN_DATE = date(2025, 8, 1)
REPORT_MONTH = "2025-03"

# As-of date for dropout predictions, early enough to evaluate them against later cancellations.
PREDICTION_DATE = date(2025, 4, 30)

# Number of fortnightly enrolment snapshots before PREDICTION_DATE used to train the dropout model.
TRAINING_FORTNIGHTS = 4

# Cutoff date for a backfill's initial load, which runs before the catch-up load.
BACKFILL_CUTOFFS = (date(2025, 4, 1),)

# Start date of the period covered by the feed of pending writes.
FEED_START = date(2025, 7, 1)

# Date range of the calendar dimension; facts dated outside it are rejected.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Children can register at ages 8 to 14; the daily run marks those who have turned 14 as completed.
MIN_AGE = 8
MAX_AGE = 14
LEAVING_AGE = 14

# Class age bands as (start, end). The end is exclusive, except that the last band includes MAX_AGE.
AGE_BANDS = ((8, 10), (10, 12), (12, 14))

# Per-centre limits on headcount (active enrolments plus active staff) and waitlist size.
CENTRE_LIMIT = 200
QUEUE_LIMIT = 40

# A rounded monthly attendance rate below this percentage signals dropout risk.
RISK_THRESHOLD = 75

# Labels that jobs look up by name.
TEACHER_ROLE = "Professora"
PAYROLL_CATEGORY = "Pagamento de Pessoal"
