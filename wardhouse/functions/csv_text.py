"""Column expressions on raw CSV lines, for cases that Spark's CSV reader cannot distinguish."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers let the regex engine match a field of any length without recursion.
_UNCLOSED_QUOTED_FIELD = r'"(?:[^"]++|"")*+'


def _field_pattern(delimiter: str) -> str:
    return rf'(?:{_UNCLOSED_QUOTED_FIELD}"|(?!")[^{delimiter}]*+)'


def strip_bom(line: Column) -> Column:
    """Remove a leading UTF-8 byte order mark (BOM)."""
    return F.regexp_replace(line, r"\A\x{FEFF}", "")


def strip_carriage_return(line: Column) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def count_quotes(line: Column) -> Column:
    """Count the double quotes in the line."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))


def has_valid_quoting(line: Column, delimiter: str = ",") -> Column:
    """Check that every quoted field ends at its closing quote. Quotes inside unquoted fields are literal."""
    field_pattern = _field_pattern(delimiter)
    return ~line.contains('"') | line.rlike(
        rf"\A{field_pattern}(?:[{delimiter}]{field_pattern})*+\z"
    )


def ends_inside_quotes(line: Column, delimiter: str = ",") -> Column:
    """Check whether the line ends in an unclosed quoted field but is otherwise validly quoted."""
    return line.rlike(
        rf"\A(?:{_field_pattern(delimiter)}[{delimiter}])*+{_UNCLOSED_QUOTED_FIELD}\z"
    )


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Split the line into an array of fields, removing enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        content = F.substr(field, F.lit(2), F.length(field) - 2)
        return F.when(
            field.like('"%"'), F.replace(content, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    field_pattern = rf'[{delimiter}]({_UNCLOSED_QUOTED_FIELD}"(?=[{delimiter}]|\z)|[^{delimiter}]*+)'
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(delimiter), line), F.lit(field_pattern)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, re.escape(delimiter))
    )
