"""Default dates for the jobs, fixed so that runs are reproducible.

The feeds contain records from 2024 and 2025 and requests from January 2026.
"""

from datetime import date, datetime

# Models train on records before this date and score records on or after it.
HISTORY_END = date(2025, 7, 1)

# As-of date for identifying overdue loans and missed appointments.
REPORT_DAY = date(2026, 1, 1)

# Default timestamp for new rows that do not provide one.
RUN_TIME = datetime(2026, 2, 1)
