"""Marts, metrics, data-quality checks and batch jobs."""
