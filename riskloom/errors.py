"""Exceptions that callers can catch and handle."""


class RiskloomError(Exception):
    """Base class for all errors explicitly raised by this library."""


class ConfigurationError(RiskloomError):
    """The Spark session is missing a required configuration setting."""


class MissingInputError(RiskloomError, FileNotFoundError):
    """No input data was found at the given path."""


class InvalidInputError(RiskloomError, ValueError):
    """A table does not have the columns or shape required by the operation."""


class ModelNotFoundError(RiskloomError, LookupError):
    """No matching model was found in the registry."""


class FitError(RiskloomError, ValueError):
    """The requested model cannot be fitted to the data."""


class OneClassError(FitError):
    """The training data contains only one class."""

    def __init__(
        self,
        message: str = "cannot train on one class: risky and other rows are both needed",
    ):
        super().__init__(message)


class ConcurrentWriteError(RiskloomError):
    """Another writer published to the same folder first."""
