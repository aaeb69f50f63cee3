"""Column-level building blocks shared by the operators."""

from corpusgraph.functions.text import (
    ARTICLE_DELIMITER,
    adjacent_pairs,
    all_digits,
    article_tokens,
    book_marked_tokens,
    book_tokens,
    clean_article_text,
    clean_book_text,
    first_line_after,
    line_breaks_to_spaces,
    pair_text,
    strip_control,
)
from corpusgraph.functions.order import rounded_desc

__all__ = [
    "ARTICLE_DELIMITER",
    "adjacent_pairs",
    "all_digits",
    "article_tokens",
    "book_marked_tokens",
    "book_tokens",
    "clean_article_text",
    "clean_book_text",
    "first_line_after",
    "line_breaks_to_spaces",
    "pair_text",
    "rounded_desc",
    "strip_control",
]
