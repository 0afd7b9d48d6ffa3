"""Runnable jobs. Each reads tables, composes operators and publishes one release."""
