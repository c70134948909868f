"""Data sources: raw tables, JSON feeds, web APIs and SQL."""
