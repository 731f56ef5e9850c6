"""Email address normalization and validation against the subscriber table's constraints."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import col, length, translate, trim, when

MAX_ADDRESS_LENGTH = 255
MAX_FLAG = 9

# Defaults for flags omitted from a new subscription.
FLAG_DEFAULTS = {"is_active": 1, "is_test_email": 0}


def is_recipient(test_only: bool = False) -> Column:
    """Return whether a subscription receives the recap. A flag is true only if it equals 1."""
    is_active = col("is_active") == 1
    return is_active & (col("is_test_email") == 1) if test_only else is_active


def normalize_address(email: Column | str = "email") -> Column:
    """Trim surrounding spaces and lowercase ASCII letters only."""
    return translate(trim(email), string.ascii_uppercase, string.ascii_lowercase)


def is_valid_address(address: Column) -> Column:
    """Check for exactly one ``@`` with text on both sides and no list delimiters (space, ``;``)."""
    return address.rlike(r"\A[^@ ;]+@[^@ ;]+\z")


def subscription_rejection_reason(address: Column) -> Column:
    """Return the reason a row's address or flags can't be stored, or null if they can."""
    reason = (
        when(address.isNull(), "missing_address")
        .when(address == "", "empty_address")
        .when(length(address) > MAX_ADDRESS_LENGTH, "address_too_long")
    )
    for flag in FLAG_DEFAULTS:
        reason = reason.when(
            ~col(flag).between(-MAX_FLAG, MAX_FLAG), "flag_out_of_range"
        )
    return reason
