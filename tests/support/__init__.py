"""Shared test utilities: synthetic tables, pure-Python reference implementations and comparison helpers."""
