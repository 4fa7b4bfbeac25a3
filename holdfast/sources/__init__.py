"""Readers and writers: input tables, CSV files and versioned output."""
