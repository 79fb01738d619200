"""Readers: stored tables, payload bodies and CSV exports."""
