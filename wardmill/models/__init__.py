"""Prediction and clustering models trained on encounter data."""
