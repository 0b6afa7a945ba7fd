"""Readers and writers for input tables, text formats, persisted tables and scratch storage."""
