"""Batch jobs that write their results to files or stored tables."""
