"""Straightforward single-process versions of the parsing rules, used as oracles.

They read whole members into memory and walk them character by character, which
is exactly what the distributed operators avoid; on small test tables that makes
them a clear statement of the expected result.
"""

from __future__ import annotations

SEP, QUOTE, NULL = "|", "`", "NULL"


def normalise(raw: bytes) -> str:
    text = raw.decode("latin-1")
    if text.endswith("\r"):
        text = text[:-1]
    return text.replace("\r", "\n")


def parse_member(lines: list[tuple[int, bytes]]):
    """Records of one data member as lists of fields, or None when it does not parse."""
    ordered = [raw for _, raw in sorted(lines)]
    body = "\n".join(normalise(raw) for raw in ordered[1:])
    records, i, n = [], 0, len(body)
    if not ordered[1:]:
        return []
    while i <= n:
        if i == n:
            break
        if body[i] == "\n":  # blank line between records
            i += 1
            continue
        fields = []
        while True:
            if i < n and body[i] == QUOTE:
                j, buf = i + 1, []
                while True:
                    if j >= n:
                        return None  # unterminated quote
                    if body[j] == QUOTE:
                        if j + 1 < n and body[j + 1] == QUOTE:
                            buf.append(QUOTE)
                            j += 2
                            continue
                        break
                    buf.append(body[j])
                    j += 1
                fields.append("".join(buf))
                i = j + 1
                if i < n and body[i] not in (SEP, "\n"):
                    return None  # text after a closing quote
            else:
                j = i
                while j < n and body[j] not in (SEP, "\n"):
                    j += 1
                tok = body[i:j]
                fields.append(None if tok == NULL else tok)
                i = j
            if i < n and body[i] == SEP:
                i += 1
                continue
            break
        records.append(fields)
        if i < n and body[i] == "\n":
            i += 1
        elif i >= n:
            break
    return records


def parse_all(rows):
    """rows: iterable of (archive_id, member, line_no, raw) -> {(archive_id, member): records or None}."""
    members: dict = {}
    for a, m, ln, raw in rows:
        members.setdefault((a, m), []).append((ln, bytes(raw)))
    return {k: parse_member(v) for k, v in members.items()}
