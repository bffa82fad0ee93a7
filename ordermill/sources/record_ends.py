"""Record boundary detection in raw CSV bytes, using the same rules as ``functions.csv_text``.

A quote only opens at the start of a field, so each line starts in one of two parser states: inside
a quoted field or between records. A sequence of complete lines maps each start state to an end
state.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Sequence
from typing import BinaryIO

_REST_OF_QUOTED = rb'(?:[^"]++|"")*+"'
_QUOTE = rb'(?<![^,\n])"' + _REST_OF_QUOTED + rb'|(?<=[^,\n])"'
_CLOSING = re.compile(_REST_OF_QUOTED)
_UP_TO_OPEN_QUOTE = re.compile(rb'(?:[^"]++|' + _QUOTE + rb")*+")
_REST_OF_RECORD = re.compile(rb'(?:[^"\n]++|' + _QUOTE + rb")*+\n")


def read_header(file: BinaryIO) -> bytes:
    """Read only the first record, which may span multiple lines."""
    start = end = _skip_byte_order_mark(file)
    in_quotes = False
    for line in file:
        if not in_quotes and line in (b"\n", b"\r\n"):
            start = end = file.tell()
            continue
        if not in_quotes or _CLOSING.match(line):
            end = file.tell()
        if not (in_quotes := _ends_inside_quotes(line, in_quotes)):
            break
    file.seek(start)
    return file.read(end - start)


def describe_block(file: BinaryIO, start: int, end: int) -> dict:
    """Summarize the lines starting in ``[start, end)`` for both possible initial parser states."""
    if start:
        file.seek(start - 1)
        file.readline(end - start + 1)
    else:
        _skip_byte_order_mark(file)
    line_start = file.tell()
    has_lines = line_start < end or start == 0
    lines = (
        file.read(max(end - line_start - 1, 0)) + file.readline() if has_lines else b""
    )
    closing_match = _CLOSING.match(lines)
    record_match = closing_match and _REST_OF_RECORD.match(lines, closing_match.end())
    return {
        "first_line": line_start if lines else None,
        "first_record_if_inside": (
            line_start + record_match.end() if record_match else None
        ),
        "opens": _ends_inside_quotes(lines, False),
        "stays_open": _ends_inside_quotes(lines, True),
        "closes": bool(closing_match),
    }


def choose_split_offsets(blocks: Sequence[dict]) -> list[int]:
    """Return the first record boundary, if any, in each of a file's blocks except the first.

    An unterminated quote is treated as literal text, so every line after it starts a new record.
    """
    last_closing_index = max(
        (i for i, block in enumerate(blocks) if block["closes"]), default=-1
    )
    offsets, in_quotes = [], False
    for index, block in enumerate(blocks):
        in_quotes = in_quotes and index <= last_closing_index
        offsets.append(block["first_record_if_inside" if in_quotes else "first_line"])
        in_quotes = block["stays_open" if in_quotes else "opens"]
    return [offset for offset in offsets[1:] if offset is not None]


def _ends_inside_quotes(lines: bytes, starts_in_quotes: bool) -> bool:
    position = 0
    if starts_in_quotes:
        if not (closing_match := _CLOSING.match(lines)):
            return True
        position = closing_match.end()
    return _UP_TO_OPEN_QUOTE.match(lines, position).end() < len(lines)


def _skip_byte_order_mark(file: BinaryIO) -> int:
    return file.seek(len(BOM_UTF8) if file.read(len(BOM_UTF8)) == BOM_UTF8 else 0)
