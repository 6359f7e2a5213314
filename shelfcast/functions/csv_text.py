"""Parse CSV records in a string column, for files whose columns are known only from the header.

A double quote opens a quoted field only at the start of the field. Within a quoted field, commas
are literal and a quote is escaped by doubling it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_CLOSED_RECORD = rf"^{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
_COMMA_AND_FIELD = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'
_OUTER_QUOTES = rf'^"({_QUOTED_TEXT})"?'
_BOM_OR_TRAILING_CR = r"^\x{FEFF}|\r\z"


def split_lines(content: Column | str) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n")


def header_fields(content: Column | str) -> Column:
    """Parse the first line into fields, ignoring any BOM. An empty line gives an empty array."""
    header = F.regexp_replace(
        F.substring_index(content, "\n", 1), _BOM_OR_TRAILING_CR, ""
    )
    return F.when(header != "", split_record(header)).otherwise(F.array())


def quotes_are_closed(record: Column) -> Column:
    """Check whether every quoted field in the record has a closing quote."""
    return ~record.contains('"') | record.rlike(_CLOSED_RECORD)


def split_record(record: Column) -> Column:
    """The unquoted fields of one record. An unclosed quote takes the rest of the record."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_COMMA_AND_FIELD), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _OUTER_QUOTES, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(field, _OUTER_QUOTES, "")
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
