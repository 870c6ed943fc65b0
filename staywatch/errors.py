"""Exceptions that callers can handle."""


class StaywatchError(Exception):
    """Base class for all staywatch errors."""


class LayoutError(StaywatchError):
    """A required column is missing or has an incompatible data type."""


class StoreError(StaywatchError):
    """A store lacks what a job needs, or another writer changed it meanwhile."""


class TrainingError(StaywatchError):
    """A model cannot be fitted to the given training data."""
