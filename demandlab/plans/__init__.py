"""Batch jobs that read from input paths, apply operators, and write or return the result."""
