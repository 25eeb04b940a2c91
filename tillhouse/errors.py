"""Job exceptions and readable formatting of Spark errors."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (Py4JJavaError, PySparkException)


class JobError(RuntimeError):
    """Raised when a job cannot continue."""


class LakeError(JobError):
    """Raised when a required lake table is unusable."""


class WarehouseError(JobError):
    """Raised when the warehouse is unreachable, or a table fails to load or validate."""


def get_root_cause(error: Exception) -> str:
    """Return the root cause as a one-line message, without the Java stack trace."""
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        message = cause.toString()
    else:
        message = str(error)
    return message.strip().partition("\n")[0] or type(error).__name__
