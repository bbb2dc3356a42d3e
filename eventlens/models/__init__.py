"""Fitted models: engagement segments, churn, lifetime value and propensity."""
