"""A reversible chat template: formatted conversations can be parsed back losslessly.

A conversation starts with `<s>`, and each turn is wrapped in the markers for its role. A control string inside a
text is escaped by inserting a backslash after its first character, even if it already has backslashes there. This
prevents turn injection and leaves all other characters unchanged. Removing one backslash restores the original text.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("[ASST] ", "</s>"),
}

# Other roles are rendered by name, with markers before the role, between the role and the text, and after the text.
OTHER_ROLE_MARKERS = ("[ROLE] ", " [TEXT] ", " [/ROLE]")

CONTROL_STRINGS = (
    BOS_TOKEN,
    *(
        marker.strip()
        for markers in (*ROLE_MARKERS.values(), OTHER_ROLE_MARKERS)
        for marker in markers
    ),
)

_ESCAPE_PATTERN = "|".join(
    rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
    for control in CONTROL_STRINGS
)
_ESCAPE = re.compile(f"({_ESCAPE_PATTERN})")
_UNESCAPE = re.compile(rf"({_ESCAPE_PATTERN})\\")
_TURN_PATTERN = re.compile(
    "|".join(
        f"{re.escape(opening)}(?P<{role}>.*?){re.escape(closing)}"
        for role, (opening, closing) in ROLE_MARKERS.items()
    )
    + "|{}(?P<role>.*?){}(?P<other>.*?){}".format(*map(re.escape, OTHER_ROLE_MARKERS)),
    re.DOTALL,
)


class RenderedTurn(NamedTuple):
    """The opening marker, escaped body and closing marker of a rendered turn."""

    opening: str
    body: str
    closing: str


def escape(text: str) -> str:
    """Escape the control strings in a text."""
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _UNESCAPE.sub(r"\1", text)


def render_turn(role: str, text: str) -> RenderedTurn:
    """Escape a turn's text and wrap it in the markers for its role."""
    prefix, separator, suffix = OTHER_ROLE_MARKERS
    opening, closing = ROLE_MARKERS.get(role) or (
        prefix + escape(role) + separator,
        suffix,
    )
    return RenderedTurn(opening, escape(text), closing)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse a formatted conversation, yielding `(role, text)` for each turn."""
    position = len(BOS_TOKEN) if formatted.startswith(BOS_TOKEN) else 0
    while position < len(formatted):
        if not (match := _TURN_PATTERN.match(formatted, position)):
            raise ValueError(f"No turn starts at character {position}.")
        yield (
            match.lastgroup if match["role"] is None else unescape(match["role"])
        ), unescape(match[match.lastgroup])
        position = match.end()
