"""Strict parsing of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(text: Column) -> Column:
    """The VARIANT of a text that is one JSON value and nothing else; NULL for any other text.

    Spark's parser stops behind the first value and ignores the rest. So the text is parsed as the first
    item of a list and its hash as the second: with anything behind the value, either the list is no JSON
    or the hash isn't its second item.
    """
    seal = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(listed, "$[1]", "bigint") == seal, F.try_variant_get(listed, "$[0]", "variant"))
