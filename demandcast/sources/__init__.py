"""Readers, writers and sinks for the forecasting tables."""
