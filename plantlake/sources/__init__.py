"""Readers for the raw store, landed responses and the clean stores."""
