"""Batch jobs that read folders and write tables: loads, data marts and the hourly pipeline."""
