"""Spark jobs for questionnaire responses that may contain protected health information (PHI)."""

__version__ = "0.1.0"
