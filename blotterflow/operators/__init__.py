"""Reusable DataFrame operators for jobs, independent of paths and streams."""
