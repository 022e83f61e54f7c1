"""Batch jobs that read and write a warehouse. Each can run independently and is safe to rerun."""
