"""Spark jobs for a video site's data: ingestion, validation, data marts, streaming and models."""
