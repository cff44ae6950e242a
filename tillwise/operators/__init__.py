"""Core analytics operators that take DataFrames, never paths, and return DataFrames or small fitted models."""
