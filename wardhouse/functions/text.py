"""Text normalization and category mapping."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.columns import ColumnOrName, as_column, first_match

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"


def trim_spaces(text: ColumnOrName) -> Column:
    """Trim Unicode spaces from both ends. ASCII strings use plain `trim`, which is several times faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.trim(text)).otherwise(
        F.btrim(text, F.lit(SPACE_SEPARATORS))
    )


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def capitalize_name(name: ColumnOrName) -> Column:
    """Trim a name, uppercase its first character and lowercase the rest: `MARY ANN` becomes `Mary ann`."""
    trimmed = trim_spaces(name)
    return F.concat(
        F.upper(F.substring(trimmed, 1, 1)), F.lower(F.substr(trimmed, F.lit(2)))
    )


def normalize_code(code: ColumnOrName) -> Column:
    """Trim and uppercase a code, such as a state code, without validating it."""
    return F.upper(trim_spaces(code))


def normalize_email(email: ColumnOrName) -> Column:
    """Trim and lowercase an email address without validating it. Return null if it is blank."""
    return empty_to_null(F.lower(trim_spaces(email)))


def map_category(
    text: ColumnOrName,
    label_aliases: Mapping[str, Sequence[str]],
    default: str | None = None,
) -> Column:
    """Map `text` to the label that lists it as an alias. Return `default` for null and unmapped values."""
    text = as_column(text)
    return first_match(
        ((text.isin(*aliases), label) for label, aliases in label_aliases.items()),
        default,
    )
