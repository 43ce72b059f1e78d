"""Typed scans, raw line scans and sinks."""
