"""Continuous versions of the summary, repair and scorecard."""
