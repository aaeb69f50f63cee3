"""Column expressions for cleaning and splitting text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal field delimiter of article dump lines.
ARTICLE_DELIMITER = "<====>"

# Leading and trailing characters at or below U+0020, the set a JVM String.trim() removes.
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_control(col: Column | str) -> Column:
    """Remove leading and trailing characters at or below U+0020 (spaces, tabs, CR, LF...)."""
    return F.regexp_replace(_c(col), _EDGE_CONTROL, "")


def clean_book_text(col: Column | str, trim: bool = True) -> Column:
    """Clean a book body: optional edge trim, keep ASCII letters, space and LF, lower-case.

    Every other character is deleted, so its neighbours join: ``ran-off`` gives
    ``ranoff`` and ``Café`` gives ``caf``.
    """
    body = strip_control(col) if trim else _c(col)
    return F.lower(F.regexp_replace(body, r"[^A-Za-z \n]+", ""))


def book_tokens(col: Column | str) -> Column:
    """Array of the cleaned lower-case words of a book body, in order."""
    return F.regexp_extract_all(clean_book_text(col, trim=False), F.lit(r"[a-z]+"), F.lit(0))


def book_marked_tokens(col: Column | str) -> Column:
    """Tokens of a cleaned body with ``_`` glued before its first and after its last character.

    The marker joins the first and last word unless cleaning left whitespace at
    that end, in which case ``_`` becomes a token of its own.
    """
    marked = F.concat(F.lit("_"), clean_book_text(col, trim=True), F.lit("_"))
    return F.regexp_extract_all(marked, F.lit(r"[a-z_]+"), F.lit(0))


def adjacent_pairs(tokens: Column) -> Column:
    """Array of structs ``(a, b)`` of consecutive tokens; empty below two tokens.

    Callers explode it and build ``concat(a, ' ', b)`` on the exploded rows, which
    keeps the string building inside generated code instead of a lambda.
    """
    n = F.size(tokens)
    firsts = F.slice(tokens, F.lit(1), n - 1)
    seconds = F.slice(tokens, F.lit(2), n - 1)
    return F.arrays_zip(firsts.alias("a"), seconds.alias("b"))


def pair_text(pair: Column) -> Column:
    """``a b`` for an exploded struct of :func:`adjacent_pairs`."""
    return F.concat(pair["a"], F.lit(" "), pair["b"])


def clean_article_text(col: Column | str) -> Column:
    """Clean article text: CR and LF become spaces, keep ASCII letters, digits, space; lower-case."""
    spaced = F.regexp_replace(_c(col), r"[\r\n]", " ")
    return F.lower(F.regexp_replace(spaced, r"[^A-Za-z0-9 ]+", ""))


def article_tokens(col: Column | str) -> Column:
    """Array of the cleaned terms of an article text or sentence, in order."""
    return F.regexp_extract_all(clean_article_text(col), F.lit(r"[a-z0-9]+"), F.lit(0))


def line_breaks_to_spaces(col: Column | str) -> Column:
    return F.regexp_replace(_c(col), r"[\r\n]", " ")


def first_line_after(col: Column | str, label: str) -> Column:
    """Text after the first ``label`` up to (not including) the next CR or LF; '' if absent."""
    return F.regexp_extract(_c(col), _quote(label) + r"([^\r\n]*)", 1)


def _quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)


def all_digits(col: Column | str) -> Column:
    return _c(col).rlike(r"^[0-9]+$")
