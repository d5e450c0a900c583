"""Custom exceptions raised by the jobs."""


class InputError(ValueError):
    """Raised when a job's input is missing, empty or unsupported."""


class SetupError(RuntimeError):
    """Raised when the Spark session is missing a required setting."""
