"""Batch jobs that read a raw customer table and write results to an output directory."""
