"""Reusable DataFrame operators: scope filters, stock versions, packaging, bins and lookups."""
