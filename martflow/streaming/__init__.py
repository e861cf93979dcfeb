"""Continuous pipelines built on Structured Streaming."""
