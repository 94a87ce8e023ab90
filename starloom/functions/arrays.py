"""Array expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, from_json, lit, when
from pyspark.sql.types import ArrayType, DataType

# The default JSON timestamp format only preserves millisecond precision.
LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    empty_array = array().cast("array<string>")
    return concat(
        *[
            when(condition, array(lit(label))).otherwise(empty_array)
            for label, condition in conditions.items()
        ]
    )


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build a single array literal from JSON values. Spark parses it once, regardless of its length."""
    return from_json(
        lit(json.dumps(values)), ArrayType(element_type), LOSSLESS_JSON_OPTIONS
    )
