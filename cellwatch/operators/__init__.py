"""Lazy DataFrame operators over telemetry, predictions and the model registry."""
