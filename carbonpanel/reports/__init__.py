"""Analytical reports over the indicator and emission feeds."""
