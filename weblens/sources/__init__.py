"""Readers for the log tables and for folders of raw log files."""
