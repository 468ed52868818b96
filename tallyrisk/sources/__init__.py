"""Input readers and shared storage for job outputs and intermediate results."""
