"""Structured Streaming jobs that keep the published reports current."""
