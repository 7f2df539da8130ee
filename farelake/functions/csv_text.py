"""Parse CSV lines stored in a string column.

Spark's `from_csv` pads or truncates lines to fit a schema. The loaders need each line's actual
field count to detect its schema and to quarantine malformed lines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, DateType, StringType, StructType

from farelake.functions.dates import read_date

# Matches a properly quoted field, or otherwise everything up to the next comma.
_FIELD_PATTERN = r'\G(?:"((?:[^"]++|"")*+)"|([^,]*+)),'


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields. Stray quotes are kept as literal text."""
    terminated_line = concat(line, lit(","))
    unquoted_fields = zip_with(
        regexp_extract_all(terminated_line, lit(_FIELD_PATTERN), 1),
        regexp_extract_all(terminated_line, lit(_FIELD_PATTERN), 2),
        lambda quoted, plain: concat(replace(quoted, lit('""'), lit('"')), plain),
    )
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to a string, date or integer type. Empty or invalid values become null."""
    if isinstance(data_type, StringType):
        return when(text != "", text)
    if isinstance(data_type, DateType):
        return read_date(text)
    return when((text != "") & ~text.contains("+"), text.try_cast(data_type))


def cast_fields(fields: Column, schema: StructType) -> list[Column]:
    """Cast an array of fields to the columns of `schema`, matching by position."""
    return [
        cast_field(get(fields, position), column.dataType).alias(column.name)
        for position, column in enumerate(schema)
    ]
