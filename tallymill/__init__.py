"""Sales, churn and competitor analytics as Spark jobs."""

__version__ = "0.1.0"
