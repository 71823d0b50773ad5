"""Batch jobs that read a source, protect it and write or maintain a stored copy."""
