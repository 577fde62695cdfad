"""Structured Streaming jobs: live 5-minute revenue and the sensor alert feed."""
