"""Operators for cleaning, scoring and encoding text corpora."""
