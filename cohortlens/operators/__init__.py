"""Reusable DataFrame steps the reports are built from."""
