"""Batch jobs that compose operators, verify the results and publish them to a table store."""
