"""Whole jobs composed from the operators: feature tables, reconciliation, runs and reports."""
