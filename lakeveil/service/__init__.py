"""Executor-side client and log analysis for the external encryption service."""
