"""Batch jobs that extract, process, combine and publish the panel."""
