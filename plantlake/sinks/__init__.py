"""Idempotent writers: rerunning one with the same input leaves its table unchanged."""
