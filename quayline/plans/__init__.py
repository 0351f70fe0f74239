"""Batch jobs composed from the operators: extract, validate, load, maintain and inspect."""
