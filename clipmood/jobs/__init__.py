"""Batch jobs: each takes its inputs, writes its results to a directory and returns them."""
