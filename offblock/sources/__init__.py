"""Data sources and sinks: tables, CSV and JSON files, and message topics."""
