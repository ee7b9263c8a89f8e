"""Exception types for failures that callers may want to handle separately."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class SourceSchemaError(ValueError):
    """Raised when a landed source is missing a column or has a column of the wrong type."""


class TableExistsError(FileExistsError):
    """Raised when a load in ``fail`` mode targets an existing table."""


class DataQualityError(ValueError):
    """Raised when rows fail a data quality check."""


class DeliveryError(OSError):
    """Raised when a sender rejects messages. The rejected messages remain pending."""


class TooManyRowsError(ValueError):
    """Raised when a job's control metadata (names, schemas, partitions) exceeds its row limit."""


# Exceptions caused by bad input or storage failures, as opposed to programming errors.
JOB_FAILURES = (
    PySparkException,
    Py4JJavaError,
    OSError,
    SourceSchemaError,
    TooManyRowsError,
)


def summarize_error(error: Exception) -> str:
    """Return a one-line error summary for run logs."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
