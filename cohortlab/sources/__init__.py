"""Readers for the source tables, the rule lists, submitted files and SQL databases."""
