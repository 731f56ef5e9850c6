"""Name normalization for matching and comparison."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, trim


def normalize_name(name: Column | str) -> Column:
    """Collapse whitespace, apply Unicode NFC normalization and lowercase a name."""

    # Spark has no built-in function for Unicode normalization.
    @pandas_udf("string")
    def to_nfc_lowercase(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return to_nfc_lowercase(collapse_whitespace(name))


def collapse_whitespace(name: Column | str) -> Column:
    return trim(regexp_replace(name, r"[ \t\r\n]+", " "))
