"""Structured Streaming jobs: alerts, running daily counts, the live dashboard and request application."""
