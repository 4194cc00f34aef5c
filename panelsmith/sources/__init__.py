"""Readers for study tables and raw files, and storage for job outputs."""
