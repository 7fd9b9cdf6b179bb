"""Readers: landed export lines, the label template and typed CSV files."""
