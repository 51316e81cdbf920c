"""Batch jobs that write to the store or to CSV directories. All are safe to rerun."""
