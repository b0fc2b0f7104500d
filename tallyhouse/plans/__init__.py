"""Batch jobs: each reads its input from storage, applies operators and writes the result."""
