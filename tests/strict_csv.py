"""A plain sequential CSV parser used as the brute-force check of the line-table scan."""

from __future__ import annotations


class Problem(Exception):
    def __init__(self, line: int, reason: str):
        super().__init__(line, reason)
        self.line = line
        self.reason = reason


def parse(text: str) -> list[tuple[int, list[str]]]:
    """Records of a file as (start line, fields); raises Problem on a quote error."""
    records = []
    i, n, line = 0, len(text), 1
    while i < n:
        if text[i] == "\n":
            i += 1
            line += 1
            continue
        start, fields = line, []
        while True:
            if i < n and text[i] == '"':
                i += 1
                buf = []
                while True:
                    if i >= n:
                        raise Problem(start, "quote")
                    c = text[i]
                    if c == '"':
                        if i + 1 < n and text[i + 1] == '"':
                            buf.append('"')
                            i += 2
                            continue
                        i += 1
                        break
                    if c == "\n":
                        line += 1
                    buf.append(c)
                    i += 1
                fields.append("".join(buf))
                if i < n and text[i] not in ",\n":
                    raise Problem(start, "quote")
            else:
                j = i
                while j < n and text[j] not in ",\n":
                    if text[j] == '"':
                        raise Problem(start, "quote")
                    j += 1
                fields.append(text[i:j])
                i = j
            if i < n and text[i] == ",":
                i += 1
                continue
            if i < n:
                i += 1
                line += 1
            break
        records.append((start, fields))
    return records


def scan_file(text: str):
    """(data records, first problem) of a file's text under the strict rules."""
    quote_problem = None
    try:
        records = parse(text)
    except Problem as p:
        quote_problem = p
        records = []
        # Records before the quote error are still checked for field counts.
        cut = text.split("\n")[: p.line - 1]
        try:
            records = parse("\n".join(cut))
        except Problem:
            records = []
    problems = []
    if records:
        width = len(records[0][1])
        problems = [(s, "fields") for s, f in records if len(f) != width]
    if quote_problem is not None:
        problems.append((quote_problem.line, "quote"))
    if problems:
        return [], min(problems)
    return records[1:], None
