"""Helpers for embedding small Python values, such as fitted parameters, as literals in a query plan."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence[Any], element_type: str) -> Column:
    """Return an array literal, serialized as a single JSON string to avoid one JVM call per element."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def map_value(
    key_col: Column, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Build a CASE WHEN lookup of ``key_col`` in a small mapping whose values are literals or columns."""
    case_expr = F.when(F.lit(False), None)
    for key, value in mapping.items():
        case_expr = case_expr.when(key_col == key, value)
    return case_expr.otherwise(default)
