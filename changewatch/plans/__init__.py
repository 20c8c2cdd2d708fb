"""Batch jobs that combine operators with their reads and writes."""
