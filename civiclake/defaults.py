"""Default job arguments.

Jobs take time as an argument instead of reading the system clock, so every run is reproducible. The dates
below pin a single reference run. Scheduled runs and the CLI pass their own values.
"""

from datetime import date, datetime

RUN_TIME = datetime(2025, 10, 15, 3, 0, 0, 123000)
RUN_DATE = RUN_TIME.date()

FIRST_USAGE_DAY = date(2025, 4, 1)
FIRST_REPORT_DAY = date(2025, 9, 29)
LAST_COMPLETE_DAY = date(2025, 10, 14)

PROPOSAL_TENANT = "brumeval"
HELP_COLLECTION = "guides"
SYNC_DOCUMENT = "sync"
TARGET_SCHEMA = "prod"
TEMPLATE_DATABASES = (1, 2)
