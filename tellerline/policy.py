"""The bank's business constants, used as default values for job arguments."""

from datetime import datetime
from decimal import Decimal

# Jobs never read the current date, so reruns are reproducible. This default applies when a caller
# omits the run time; the CLI always requires one.
DEFAULT_RUN_TIME = datetime(2024, 2, 29, 12)

# Client statuses, and the minimum holdings in the base currency to qualify as VIP.
BASE_CURRENCY = "BGN"
VIP_THRESHOLD = Decimal(100_000)
VIP_STATUS = "VIP клиент"
STANDARD_STATUS = "standard"
BLOCKED_STATUS = "blocked"

# Bulgarian for "account", used in generated account names.
ACCOUNT_LABEL = "сметка"

# Employee statuses.
ACTIVE = "active"
DISMISSED = "dismissed"
VACATION = "vacation"
SICK = "sick"
MATERNITY = "maternity"
ABSENCES = (VACATION, SICK, MATERNITY)

# Workforce report defaults.
EMAIL_DOMAIN = "bank.example"
NAME_SEARCH = "l"
TENURE_YEARS = 5
HIGH_SALARY = Decimal(5_000)
TOP_EARNERS = 5
RECENT_MONTHS = 2

# Months without a login before a user is archived, and months before a password change is due.
INACTIVITY_MONTHS = 3
PASSWORD_MONTHS = 3
