"""Text normalization for comparing song labels."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, regexp_replace, trim

_WHITESPACE_PATTERN = r"[ \t\n\r]+"


def normalize_text(column: Column | str) -> Column:
    """Normalize a text column to NFC and lowercase, then collapse and trim whitespace.

    Spark has no built-in Unicode normalization, so that step uses a pandas UDF.
    Callers apply this to distinct labels rather than to every play.
    """

    @pandas_udf("string")
    def normalize_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return trim(regexp_replace(lower(normalize_nfc(column)), _WHITESPACE_PATTERN, " "))
