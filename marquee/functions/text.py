"""Text normalisation helpers.

Spark has no Unicode normal-form function, so tag normalisation runs as an
Arrow-batched pandas UDF; callers apply it to distinct spellings only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normalize_tag_text(text: str | None) -> str | None:
    """NFC, trim both ends, collapse inner white space to one space, lower-case."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).lower()


@pandas_udf(StringType())
def _normalize_tag_udf(texts: pd.Series) -> pd.Series:
    return texts.map(normalize_tag_text, na_action="ignore")


# Declared non-deterministic only so the optimizer keeps it where it is written:
# otherwise it infers filters on the normal form and copies the Python call
# onto every row of the table the spellings are joined back to.
_normalize_tag_pinned = _normalize_tag_udf.asNondeterministic()


def normalize_tag(col: Column) -> Column:
    """Column form of :func:`normalize_tag_text`."""
    return _normalize_tag_pinned(col)
