"""Default dates and seeds. Each job accepts overrides as keyword arguments."""

from datetime import date, timedelta

# End date of the historical purchase data, and the reference date for recency.
AS_OF = date(2020, 9, 22)

# Twelve weeks: the spend prediction horizon and the inactivity threshold for churn.
HORIZON_DAYS = 84

# Feature cutoff date (inclusive) for the spend and churn models.
CUTOFF = AS_OF - timedelta(days=HORIZON_DAYS)

# End date of the incremental feed that follows the historical data.
FEED_AS_OF = AS_OF + timedelta(days=HORIZON_DAYS)

# The first day of regular trading; backfills start from this month.
FIRST_TRADING_DAY = date(2018, 9, 1)

# Epoch for day numbers in encoded purchase lines, and the earliest plausible purchase date.
DAY_ZERO = date(2018, 1, 1)

SEED = 42
