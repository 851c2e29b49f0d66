"""Structured Streaming entry points, whose results do not depend on arrival order."""
