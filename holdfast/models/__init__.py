"""Fitting, tuning, calibrating, storing and applying churn models."""
