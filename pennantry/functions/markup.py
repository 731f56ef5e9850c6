"""Column expressions for rendering text and HTML."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    concat_ws,
    lit,
    replace,
    sort_array,
    struct,
    when,
)

# The ampersand must come first to avoid double-escaping the other entities.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}

# Email clients ignore style sheets, so tables are styled inline.
TABLE_START = '<table border="1" cellpadding="6" style="border-collapse:collapse">'
TABLE_END = "</table>"


def text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, treating nulls as empty strings."""
    return concat_ws("", *(lit(part) for part in parts))


def escape_html(value: Column | str) -> Column:
    """Escape a value for use as HTML text. Null becomes an empty string."""
    escaped = coalesce(value, lit(""))
    for character, entity in HTML_ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped


def html_element(tag: str, *parts: Column | str) -> Column:
    return text(f"<{tag}>", *parts, f"</{tag}>")


def table_row(cells: Sequence[Column | str], tag: str = "td") -> Column:
    """Render an HTML table row. A string array column expands to one cell per element."""
    joined_cells = concat_ws(f"</{tag}><{tag}>", *(lit(cell) for cell in cells))
    return html_element("tr", html_element(tag, joined_cells))


def concat_ordered(
    order_by: Sequence[Column | str], value: Column, separator: str = ""
) -> Column:
    """Aggregate: concatenate a small group's non-null values, sorted ascending by ``order_by``."""
    entry = when(value.isNotNull(), struct(*order_by, value.alias("joined_value")))
    return array_join(sort_array(collect_list(entry))["joined_value"], separator)
