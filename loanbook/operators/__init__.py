"""Reusable DataFrame operators behind the marts and metrics."""
