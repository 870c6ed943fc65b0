"""Structured Streaming jobs: the prediction service and its incrementally updated reports."""
