"""Batch jobs that read and write the given tables and can be rerun after an interruption."""
