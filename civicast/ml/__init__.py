"""Forecast models on MLlib: specs, training frames, training, validation, scoring."""
