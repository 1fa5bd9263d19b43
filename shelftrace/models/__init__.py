"""Estimation and forecasting models trained on historical data."""
