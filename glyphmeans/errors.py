"""Exceptions that abort an analysis."""


class EmptyInputError(ValueError):
    """Raised when there are no valid vectors to cluster."""


class NoScoreError(ValueError):
    """Raised when no k produces at least two clusters, so no silhouette score can be computed."""


class ModelTooLargeError(ValueError):
    """Raised when a model would exceed the broadcast size limit."""


class FolderInUseError(ValueError):
    """Raised when an output folder contains something other than this job's results."""
