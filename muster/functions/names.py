"""Parsing of personal names in the format `Surname, Title. Given (Other)`."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    translate,
    when,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WORD_AFTER_COMMA = r",\p{IsWhite_Space}([\p{L}\p{N}_]+)"


def last_name(name: Column) -> Column:
    """Extract the text before the first ", ", or the whole name if there is none."""
    return substring_index(name, ", ", 1)


def honorific(name: Column) -> Column:
    """Extract the second ", "-delimited field up to its first ". ", or null if there is no ", "."""
    second_field = substring_index(substring_index(name, ", ", 2), ", ", -1)
    return when(name.contains(", "), substring_index(second_field, ". ", 1))


def before_last_comma(name: Column) -> Column:
    """Extract the text before the last comma, or null if there is no comma."""
    prefix_length = length(name) - length(substring_index(name, ",", -1)) - 1
    return when(name.contains(","), left(name, prefix_length))


def word_after_comma(name: Column) -> Column:
    """Extract the first Unicode word after a comma and one whitespace character, or null."""
    return nullif(regexp_extract(name, _WORD_AFTER_COMMA, 1), lit(""))


def family_key(name: Column) -> Column:
    """Build a surname join key: truncate at "(" or ",", remove punctuation and trim whitespace."""
    surname = substring_index(substring_index(name, "(", 1), ",", 1)
    return btrim(translate(surname, string.punctuation, ""), lit(WHITE_SPACE))
