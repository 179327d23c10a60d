"""Batch jobs that write to a destination. Each can be safely rerun after an interruption."""
