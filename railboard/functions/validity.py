"""Validation rules for position records and feed responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railboard.feeds import MIN_HTTP_ERROR_STATUS
from railboard.functions.documents import is_json_object

# Position record validation errors, in order of precedence.
MISSING_TRAIN_ID = "missing TrainId"
MISSING_CIRCUIT_ID = "missing CircuitId"

# Response outcomes.
USABLE = "usable"
HTTP_ERROR = "http_error"
UNREADABLE = "unreadable"


def is_valid_position() -> Column:
    """Check whether a record has train and circuit IDs. Never null; supports predicate pushdown."""
    return F.expr("train_id IS NOT NULL AND train_id != '' AND circuit_id IS NOT NULL")


def validation_error() -> Column:
    """Return a record's validation error, or null. Values are not trimmed; circuit 0 is valid."""
    return F.when(F.expr("train_id IS NULL OR train_id = ''"), MISSING_TRAIN_ID).when(
        F.isnull("circuit_id"), MISSING_CIRCUIT_ID
    )


def is_success_status() -> Column:
    """Check whether a response's HTTP status indicates success."""
    return F.col("response_status") < MIN_HTTP_ERROR_STATUS


def is_usable_response() -> Column:
    """Check whether a response succeeded and its body is a JSON object."""
    return is_success_status() & is_json_object("response_body")


def response_outcome() -> Column:
    """Classify a response as an HTTP error, unreadable or usable."""
    return (
        F.when(~is_success_status(), HTTP_ERROR)
        .when(is_json_object("response_body"), USABLE)
        .otherwise(UNREADABLE)
    )
