"""Structured Streaming jobs. Each resumes when restarted with the same ``output_dir``."""
