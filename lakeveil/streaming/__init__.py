"""Structured Streaming copy jobs. Each resumes from its checkpoint on restart."""
