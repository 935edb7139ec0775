"""Default reporting period for the predefined queries."""

from datetime import date

FIRST_DAY = date(2025, 1, 1)
BUSINESS_DATE = date(2025, 6, 30)
