"""Continuous loading and alerting with Structured Streaming."""
