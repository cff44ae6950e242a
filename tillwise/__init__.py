"""Customer analytics for retail purchase histories, on Spark: features, segments and lifetime value."""

__version__ = "0.1.0"
