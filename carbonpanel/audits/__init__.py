"""Data-quality reports on responses, uploads, feeds and published tables."""
