"""Batch jobs that compose operators and write their outputs. Each job is safe to rerun."""
