"""DuckDB reference queries for :mod:`shelftrace.plans.database`."""

from shelftrace.plans.panels_sql import DAILY_PRICE_PANEL
from shelftrace.plans.steps_sql import DAILY_MAX_PRICE

# A database round trip must not change the results.
DATABASE_DAILY_MAX_PRICE = DAILY_MAX_PRICE
DATABASE_PANEL_RELOAD = DAILY_PRICE_PANEL
