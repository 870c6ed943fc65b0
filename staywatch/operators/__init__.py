"""Reusable DataFrame transformations and model fitting routines."""
