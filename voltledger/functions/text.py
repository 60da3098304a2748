"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    url_decode,
    when,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf';((?:"{_QUOTED_TEXT_PATTERN}"?)?[^;]*+)'
_QUOTED_PREFIX_PATTERN = rf'\A"({_QUOTED_TEXT_PATTERN})"?'


def clean_text(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; ``trim`` would leave tabs and no-break spaces."""
    # Fast path: most text starts and ends with visible ASCII, which a byte check detects without decoding.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def split_fields(line: Column) -> Column:
    """Split a line on semicolons outside double quotes and unquote each field."""
    unquoted = transform(_split_quoted_fields(line), _unquote)
    return when(line.contains('"'), unquoted).otherwise(split(line, ";"))


def count_fields(line: Column) -> Column:
    """Count the fields :func:`split_fields` would return, at a fraction of its cost."""
    n_semicolons = octet_length(line) - octet_length(replace(line, lit(";")))
    return when(line.contains('"'), size(_split_quoted_fields(line))).otherwise(
        n_semicolons + 1
    )


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, preserving plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def _split_quoted_fields(line: Column) -> Column:
    return regexp_extract_all(concat(lit(";"), line), lit(_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, _QUOTED_PREFIX_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, _QUOTED_PREFIX_PATTERN, "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
