"""Forecasting, prediction and recommendation models trained on warehouse data."""
