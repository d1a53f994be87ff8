"""Structured Streaming jobs. Their results do not depend on batch size, arrival order or restarts."""
