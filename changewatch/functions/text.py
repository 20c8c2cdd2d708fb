"""Column expressions for trimming, escaping and splitting strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Characters with the Unicode White_Space property, which excludes zero-width spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The ampersand is escaped first and unescaped last to avoid double conversion.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}

# Matches a fully quoted or quote-free field and its comma, anchored to the previous match's end.
_CSV_FIELD = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def named_column(name: str) -> Column:
    """Reference a column by a user-supplied name that may contain dots or special characters."""
    return col("`" + name.replace("`", "``") + "`")


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null.

    ``nullif`` evaluates its argument twice inside a conditional branch, which would double the
    cost of a regex search over a page. This evaluates it once.
    """
    return get(array_remove(array(text), ""), 0)


def escape_html(text: Column) -> Column:
    """Escape text for use in an HTML element or a double-quoted attribute."""
    for character, entity in HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def unescape_html(text: Column) -> Column:
    """Undo one level of :func:`escape_html`."""
    for character, entity in reversed(HTML_ENTITIES.items()):
        text = replace(text, lit(entity), lit(character))
    return text


def csv_fields(line: Column) -> Column:
    """Split a line into its fields, still quoted, up to the first one with broken quoting.

    ``from_csv`` repairs broken quoting silently; here the line is well formed exactly if joining
    the fields with commas gives it back.
    """
    matched_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD))
    return when(line.contains('"'), matched_fields).otherwise(split(line, ","))


def csv_value(field: Column) -> Column:
    """Unquote a field returned by :func:`csv_fields`. Empty fields become null."""
    inner = field.substr(lit(2), length(field) - 2)
    unquoted = replace(inner, lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
