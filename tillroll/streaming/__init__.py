"""Incremental upkeep of the summaries and the monthly gap from a stream of receipt lines."""
