"""The ways in which a job stops on purpose, and the errors that fail only one of its steps."""

from pyspark import errors

# What a user's SQL raises when it meets a value that it can't take.
INVALID_VALUE_ERRORS = (
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.NumberFormatException,
    errors.SparkRuntimeException,
)


class FleetError(Exception):
    """Base class of the errors below."""


class InvalidRequestError(FleetError):
    """The job was asked for something that it must not or cannot do."""


class VerificationError(FleetError):
    """Written data isn't what was expected, so it was not published."""


class ConcurrentModificationError(FleetError):
    """Another job changed the same table first. Running again is safe."""
