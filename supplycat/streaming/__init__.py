"""Streaming jobs over the stock change extract: current stock, daily change counts, incremental report."""
