"""Exceptions that abort a job."""


class MissingInputError(FileNotFoundError):
    """Raised when an input table does not exist or is incomplete."""


class ValidationError(ValueError):
    """Raised when data violates a rule that downstream steps depend on."""
