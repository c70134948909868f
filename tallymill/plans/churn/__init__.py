"""Churn: the weekly scoring job, follow-up lists for the CRM, and retention reports."""
