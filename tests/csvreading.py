"""Optionally quoted CSV text read character by character, for comparison with the parser's expressions.

Fields are separated by ``,``; a field may be enclosed in ``"``; inside quotes
``""`` and ``\\"`` each stand for one quote and a newline continues the field;
an unquoted ``\\N`` is null.
"""

from __future__ import annotations

START, UNQUOTED, QUOTED, CLOSED = 0, 1, 2, 3


def scan(text: str, inside: bool, fields: list | None = None):
    """Run the field state machine over ``text``.

    Returns the final state; when ``fields`` is a list, completed fields are
    appended to it as ``(value, quoted)``.
    """
    state = QUOTED if inside else START
    buf: list[str] = []
    quoted = inside
    i, n = 0, len(text)
    while i < n:
        ch = text[i]
        if state == QUOTED:
            if ch == "\\" and i + 1 < n and text[i + 1] == '"':
                buf.append('"')
                i += 2
                continue
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    buf.append('"')
                    i += 2
                    continue
                state = CLOSED
            else:
                buf.append(ch)
        elif ch == ",":
            if fields is not None:
                fields.append(("".join(buf), quoted))
            buf, quoted, state = [], False, START
        elif state == START and ch == '"':
            state, quoted = QUOTED, True
        else:
            if state == START:
                state = UNQUOTED
            buf.append(ch)
        i += 1
    if fields is not None:
        fields.append(("".join(buf), quoted))
    return state


def quote_transition(text: str) -> int:
    """Two-bit code of a line's effect on the quote state.

    Bit 0: ends inside quotes when the line starts outside; bit 1: ends inside
    quotes when the line starts inside a quoted field.
    """
    out_end = scan(text, False) == QUOTED
    in_end = scan(text, True) == QUOTED
    return int(out_end) | (int(in_end) << 1)


def split_record(text: str) -> tuple[list[str | None], bool]:
    """Fields of one record and whether it ends inside an open quote."""
    fields: list = []
    state = scan(text, False, fields)
    values = [None if (not q and v == "\\N") else v for v, q in fields]
    return values, state == QUOTED
