"""Batch jobs that load, repair and maintain stored tables. Each can be rerun safely."""
