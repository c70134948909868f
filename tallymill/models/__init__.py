"""Models for churn and win probability, forecasting, clustering, and market estimation."""
