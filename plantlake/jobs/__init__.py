"""Batch entry points. Each takes a lake, writes to it and records its run."""
