"""Readers for stored tables, the report topic and zone files."""
