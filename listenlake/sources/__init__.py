"""Scans and sinks: table files, message-log records and their streaming forms."""
