"""Simple sequential readers used as reference implementations for the split-based readers."""

import json


def _find_record_end(text, start):
    """Return the end offset of the CSV record beginning at `start`, or None if its quoting is malformed."""
    pos = start
    while True:
        if text[pos] == '"':
            pos = text.find('"', pos + 1)
            while pos >= 0 and text[pos + 1] == '"':
                pos = text.find('"', pos + 2)
            if pos < 0 or not text.startswith((",", "\n", "\r\n"), pos + 1):
                return None
        while text[pos] not in ",\n":
            pos += 1
        if text[pos] == "\n":
            return pos
        pos += 1


def reference_csv_records(text, max_record_lines=0):
    """Yield (line number, text, is malformed) for each CSV record, including empty lines."""
    text = text.removesuffix("\n") + "\n"
    start = 0
    line_no = 1
    while start < len(text):
        end = _find_record_end(text, start)
        if end is not None and 0 < max_record_lines <= text.count("\n", start, end):
            end = None
        record = text[start : text.index("\n", start) if end is None else end]
        yield line_no, record.removesuffix("\r"), end is None
        start = start + len(record) + 1
        line_no = line_no + record.count("\n") + 1


def reference_array_elements(text):
    """Return the `data` array of a JSON document, or None if the document is invalid or has no such array."""
    try:
        document = json.loads(text.removeprefix("\ufeff"), parse_constant=int)
    except ValueError:
        return None
    return (
        document["data"]
        if isinstance(document, dict) and isinstance(document.get("data"), list)
        else None
    )
