"""Sinks for tables, CSV directories, the report topic and the incident API."""
