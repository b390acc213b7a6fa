"""Column expressions for parsing CSV text.

Spark's CSV source applies one header to all files and cannot distinguish an empty field from a
missing trailing field. Both matter here, so records and fields are parsed with regexes instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is quoted only if it starts with a quote that is closed later. Possessive quantifiers
# prevent stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+{_UNQUOTED_TEXT}'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)\r?(?:\n|\z)"
# Exclude a byte order mark from the header, as Spark's line reader does.
_HEADER = rf"\A\uFEFF?+{_RECORD}"

_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_UP_TO_OPEN_FIELD = rf'(?:{_CLOSED_FIELD},)*+"{_QUOTED_TEXT}\z'


def header_line(csv_text: Column | str) -> Column:
    """Return the unparsed first record of a file, or an empty string for an empty file."""
    return F.regexp_extract(csv_text, _HEADER, 1)


def record_lines(csv_text: Column | str) -> Column:
    """Return the unparsed records after the header in order, skipping empty lines."""
    body = F.regexp_replace(csv_text, _HEADER, "")
    return F.array_remove(F.regexp_extract_all(body, F.lit(_RECORD), 1), "")


def split_fields(record: Column) -> Column:
    """Split a record into fields, unquoting them but leaving them otherwise unchanged."""

    def unquote(field: Column) -> Column:
        stripped = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1")
        unescaped = F.replace(stripped, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    plain_fields = F.split(record, ",")
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        plain_fields
    )


def has_unescaped_quote(line: Column) -> Column:
    """Check whether a physical line contains a quote that is not escaped by doubling."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"')


def ends_inside_quotes(line: Column, *, starts_inside: bool) -> Column:
    """Check whether a quoted field is still open at the end of a physical line."""
    if starts_inside:
        return line.rlike(rf'\A{_QUOTED_TEXT}(?:\z|"[^,]*+,{_UP_TO_OPEN_FIELD})')
    return line.rlike(rf"\A{_UP_TO_OPEN_FIELD}")
