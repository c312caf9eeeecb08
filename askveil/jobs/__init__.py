"""Batch jobs that run the operators and persist their results. Every job is safe to rerun."""
