"""Helpers to summarize and classify Spark errors, for jobs that report a failure and continue."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import AnalysisException, PySparkException, PythonException

# PySpark converts only some JVM exceptions; the rest are wrapped in Py4JJavaError.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

# SQLSTATE classes that indicate a query error: unsupported feature, cardinality violation, data
# exception, invalid statement, limit exceeded, and user-raised error.
_QUERY_SQLSTATE_CLASSES = ("0A", "21", "22", "42", "54", "P0")
# Throwables that Spark functions raise without a SQLSTATE.
_QUERY_THROWABLES = (
    "java.lang.ArithmeticException",
    "java.lang.IllegalArgumentException",
    "java.lang.IndexOutOfBoundsException",
    "java.lang.NegativeArraySizeException",
    "java.lang.StackOverflowError",
    "java.time.DateTimeException",
    "org.apache.spark.SparkRuntimeException",
)


def summarize_error(error: Exception) -> str:
    """Return a one-line error message without the query plan or stack trace."""
    if isinstance(error, PythonException):
        return str(error).strip().rpartition("\n")[2]
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error
    return str(cause).strip().partition("\n")[0]


def is_query_error(error: Exception) -> bool:
    """Return whether the query itself caused the error, rather than an I/O or cluster failure.

    Only error classes and causes are checked, because messages may quote the query or its data.
    """
    if isinstance(error, AnalysisException):
        return True
    has_query_throwable = False
    for cause in _iter_causes(error):
        is_spark_throwable = _is_java_instance(cause, "org.apache.spark.SparkThrowable")
        condition, sql_state = (
            (cause.getCondition(), cause.getSqlState())
            if is_spark_throwable
            else ("", "")
        )
        if (condition or "").startswith("FAILED_READ_FILE"):
            return False
        if (sql_state or "").startswith(_QUERY_SQLSTATE_CLASSES):
            return True
        if _is_java_instance(cause, "java.io.IOException"):
            return False
        has_query_throwable |= any(
            _is_java_instance(cause, name) for name in _QUERY_THROWABLES
        )
    return has_query_throwable


def _iter_causes(error: Exception) -> Iterator[JavaObject]:
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        yield cause
        cause = cause.getCause()


def _is_java_instance(throwable: JavaObject, class_name: str) -> bool:
    return is_instance_of(SparkContext._gateway, throwable, class_name)
