"""Readers and bar parsers for source tables, poll files and quote responses."""
