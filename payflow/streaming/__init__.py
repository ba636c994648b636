"""Structured Streaming jobs that keep the clean layer and reports current."""
