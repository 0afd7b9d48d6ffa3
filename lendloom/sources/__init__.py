"""Readers and writers for table directories, releases, CSV extracts, models and the run log."""
