"""Exceptions for errors that the caller can fix."""


class InputError(ValueError):
    """Raised when an input is missing or is not in the format that a job requires."""


class NotFittedError(RuntimeError):
    """Raised when predicting or transforming before a model has been fitted or saved."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit fails to converge to the required tolerance."""
