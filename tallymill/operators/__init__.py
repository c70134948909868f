"""Reusable DataFrame transformations, parameterized by column names, dates and thresholds."""
