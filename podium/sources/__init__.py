"""Readers and writers: stored tables, result files, calendar pages."""
