"""Readers of the catalog tables and the staging conformer."""
