"""Readers for stored tables and streams."""
