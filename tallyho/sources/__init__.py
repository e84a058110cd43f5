"""Readers: tables, text files, delimited and JSON files, databases, streams."""
