"""DuckDB reference queries that recompute the final tables of the per-customer streams from scratch."""

from tillwise.plans.inputs_sql import (
    ALL_LINES_CTES,
    EVENTS_CTES,
    PREDICTION_EXPR,
    PREDICTIONS_CTES,
    SPEND_FEATURES,
    nearest,
)
from tillwise.plans.upkeep_sql import FEED_BUYER_FEATURES, customer_totals_sql

STREAM_RFM = f"WITH {EVENTS_CTES} {customer_totals_sql('feed_lines')}"

STREAM_SEGMENTS = f"WITH {ALL_LINES_CTES} SELECT * EXCLUDE (as_of, squared_distance) FROM ({nearest(FEED_BUYER_FEATURES)})"

STREAM_LTV_SCORES = f"""
WITH {ALL_LINES_CTES}, {PREDICTIONS_CTES}
SELECT customer_id, {", ".join(SPEND_FEATURES)}, {PREDICTION_EXPR} AS predicted_ltv FROM ({FEED_BUYER_FEATURES}), model
"""
