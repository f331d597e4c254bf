"""Text splitting with the rules of Java's ``String.split``.

Java keeps leading and inner empty tokens and drops trailing ones; Spark's
``split`` keeps all of them. Stripping trailing separators first gives the
Java result, except that a text made only of separators yields no token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Single whitespace characters, as Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def java_split(text: Column, sep_class: str) -> Column:
    """Split ``text`` at each single character of regex class ``sep_class``, Java-style.

    Empty text gives one empty token; text made only of separators gives none; null gives null.
    """
    stripped = F.regexp_replace(text, rf"{sep_class}+\z", "")
    return (F.when(text.isNull(), F.lit(None))
            .when(text == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, sep_class, -1)))


def whitespace_tokens(text: Column) -> Column:
    """Tokens of ``text`` split at every single whitespace character."""
    return java_split(text, WHITESPACE_CLASS)


def split_fields(line: Column, sep: str) -> Column:
    """Fields of a delimited line split on the literal ``sep``, trailing empty fields dropped."""
    import re
    return java_split(line, re.escape(sep))
