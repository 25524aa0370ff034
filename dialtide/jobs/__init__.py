"""Batch jobs that write tables. Each job returns its output, read back from the target."""
