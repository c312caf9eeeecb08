"""Readers for input tables, and readers and writers for stored tables."""
