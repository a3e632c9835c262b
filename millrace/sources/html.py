"""Extract repeated records, such as search results, from saved HTML pages."""

from collections.abc import Mapping
from dataclasses import dataclass
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from millrace.functions.columns import ColumnOrName

# HTML void elements, which never have an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)


@dataclass(frozen=True)
class FieldSelector:
    """A CSS-like selector that locates a field's values within a record.

    `path` is a chain of descendant selectors such as `p.name a`. Each step is a tag, with an optional
    `.class` filter and an optional `:n` suffix that keeps only the n-th match (1-based).
    Each value is the trimmed text of a matched element, or its trimmed `attribute` if one is set.
    """

    path: str
    attribute: str | None = None


class _LenientHTMLParser(HTMLParser):
    """Builds an element tree, ignoring unmatched end tags. An end tag also closes any unclosed descendants."""

    def __init__(self, markup: str) -> None:
        super().__init__()
        self.root = Element("page")
        self._open = [self.root]
        self.feed(markup)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        element = SubElement(
            self._open[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in VOID_TAGS:
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag not in ("script", "style"):
            SubElement(self._open[-1], "#text").text = data


def _select_elements(root: Element, path: str) -> list[Element]:
    matches = [root]
    for step in path.split():
        selector, _, nth = step.partition(":")
        tag, _, class_name = selector.partition(".")
        descendants = (
            element
            for match in matches
            for element in match.iter(tag)
            if element is not match
        )
        matches = [
            element
            for element in dict.fromkeys(descendants)
            if not class_name or class_name in element.get("class", "").split()
        ]
        if nth:
            matches = matches[int(nth) - 1 : int(nth)]
    return matches


def _extract_field_values(record: Element, field: FieldSelector) -> list[str]:
    return [
        (
            element.get(field.attribute, "")
            if field.attribute
            else "".join(element.itertext())
        ).strip()
        for element in _select_elements(record, field.path)
    ]


def extract_html_records(
    content: ColumnOrName, encoding: str, path: str, fields: Mapping[str, FieldSelector]
) -> Column:
    """Parse HTML bytes into an array of the records matching `path`, each with an array of strings per field."""
    record_schema = ", ".join(f"{name}: array<string>" for name in fields)

    def parse_page(page: bytes) -> list[dict[str, list[str]]]:
        records = _select_elements(
            _LenientHTMLParser(page.decode(encoding, errors="replace")).root, path
        )
        return [
            {
                name: _extract_field_values(record, field)
                for name, field in fields.items()
            }
            for record in records
        ]

    @pandas_udf(f"array<struct<{record_schema}>>")
    def extract_records(pages: pd.Series) -> pd.Series:
        return pages.map(parse_page, na_action="ignore")

    return extract_records(content)
