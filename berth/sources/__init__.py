"""Readers and writers: stored tables, databases and delivered CSV files."""
