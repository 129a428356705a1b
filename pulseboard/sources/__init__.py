"""Scans and sinks: the only modules that touch storage."""
