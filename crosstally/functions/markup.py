"""Column expressions that render HTML fragments. All text content is escaped."""

from __future__ import annotations

import html
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    lit,
    size,
    split,
    transform,
    when,
)

from crosstally.functions.text import escape_html

_EMPTY_HTML = "<p><em>none</em></p>"


def element(tag: str, text: Column) -> Column:
    return _wrap_in_tag(tag, escape_html(text))


def render_paragraphs(text: Column) -> Column:
    """Render each non-blank line as a paragraph."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"(?U)\S"))
    return array_join(transform(lines, lambda line: element("p", line)), "")


def bullet_list(texts: Column) -> Column:
    items = array_join(transform(texts, lambda text: element("li", text)), "")
    return when(size(texts) > 0, _wrap_in_tag("ul", items)).otherwise(_EMPTY_HTML)


def table(records: Column, headers: Mapping[str, str]) -> Column:
    """Render a table with one row per record. ``headers`` maps each displayed field to its column header."""

    def render_row(record: Column) -> Column:
        cells = array(*(record[field].cast("string") for field in headers))
        return _wrap_in_tag(
            "tr", array_join(transform(cells, lambda text: element("td", text)), "")
        )

    header_cells = "".join(
        f"<th>{html.escape(header)}</th>" for header in headers.values()
    )
    body = array_join(transform(records, render_row), "")
    return when(
        size(records) > 0, _wrap_in_tag("table", lit(f"<tr>{header_cells}</tr>"), body)
    ).otherwise(_EMPTY_HTML)


def render_sections(sections: Mapping[str, Column]) -> Column:
    """Concatenate HTML fragments, each preceded by its heading."""
    return concat(
        *(
            concat(lit(f"<h2>{html.escape(title)}</h2>"), body)
            for title, body in sections.items()
        )
    )


def _wrap_in_tag(tag: str, *fragments: Column) -> Column:
    return concat(lit(f"<{tag}>"), *fragments, lit(f"</{tag}>"))
