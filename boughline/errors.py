"""Custom exceptions raised by the jobs."""


class InvalidInputError(ValueError):
    """Raised when a job in strict mode encounters an invalid message or log line."""
