"""Strict readers for JSON documents: record envelopes and validation-list files.

Envelope documents are ``{"org": [ {record}, ... ]}``.  Element members match the
nine record fields by name ignoring letter case; unknown members are ignored; a
member given twice keeps its last value; null or absent fields take defaults.
Integers must be JSON integers inside signed 32-bit range and strings must be
JSON strings.  A document that is not valid JSON is a 'syntax' fault; valid JSON
of the wrong shape is a 'shape' fault; either way the document yields no rows.

Python's JSON decoder runs per document inside Arrow-batched tasks; documents
are the unit of input, so Spark spreads them over tasks like any other rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa

from keyloom.schema import INT_FIELDS, RECORD_FIELDS

_BY_LOWER = {f.lower(): f for f in RECORD_FIELDS}
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


class _Obj(list):
    """A JSON object kept as its ordered (name, value) pairs."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def loads(text: str):
    return json.loads(text, object_pairs_hook=_Obj, parse_constant=_reject_constant)


class ShapeError(ValueError):
    pass


def _record(element) -> dict:
    if not isinstance(element, _Obj):
        raise ShapeError("element is not an object")
    rec = {f: (0 if f in INT_FIELDS else "") for f in RECORD_FIELDS}
    for name, value in element:
        field = _BY_LOWER.get(name.lower())
        if field is None:
            continue
        if value is None:
            rec[field] = 0 if field in INT_FIELDS else ""
        elif field in INT_FIELDS:
            if isinstance(value, bool) or not isinstance(value, int):
                raise ShapeError(f"{field} is not an integer")
            if not INT32_MIN <= value <= INT32_MAX:
                raise ShapeError(f"{field} outside 32-bit range")
            rec[field] = value
        else:
            if not isinstance(value, str):
                raise ShapeError(f"{field} is not a string")
            value.encode("utf-8")
            rec[field] = value
    return rec


def parse_envelope(body: str) -> tuple[str | None, list[dict]]:
    """(fault, records): fault is None, 'syntax' or 'shape'."""
    try:
        doc = loads(body)
    except (ValueError, RecursionError):
        return "syntax", []
    if not isinstance(doc, _Obj):
        return "shape", []
    members = dict(doc)
    if "org" not in members:
        return None, []
    elements = members["org"]
    if not isinstance(elements, list) or isinstance(elements, _Obj):
        return "shape", []
    try:
        return None, [_record(e) for e in elements]
    except (ShapeError, UnicodeEncodeError):
        return "shape", []


ENVELOPE_ROW = pa.schema(
    [
        pa.field("doc_id", pa.int64()),
        pa.field("file_name", pa.string()),
        pa.field("fault", pa.string()),
        pa.field("position", pa.int32()),
    ]
    + [pa.field(f, pa.int32() if f in INT_FIELDS else pa.string()) for f in RECORD_FIELDS]
)


ROWS_AT_ONCE = 5_000


def _envelope_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for doc_id, name, body in zip(*(batch.column(c) for c in ("doc_id", "file_name", "body"))):
            doc_id, name = doc_id.as_py(), name.as_py()
            fault, records = parse_envelope(body.as_py() or "")
            if fault:
                yield (doc_id, name, fault, None, *[None] * len(RECORD_FIELDS))
            for pos, rec in enumerate(records):
                yield (doc_id, name, None, pos, *rec.values())


def envelope_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: documents (doc_id, file_name, body) to element rows.

    Good documents give one row per element; a bad document gives one row with
    ``fault`` set and no position.  One document is parsed at a time and rows leave in
    small batches, so memory does not grow with the number of documents in a batch.
    """
    rows = _envelope_rows(batches)
    while some := list(islice(rows, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*some), ENVELOPE_ROW)], schema=ENVELOPE_ROW
        )


LIST_ROW = pa.schema(
    [
        pa.field("list_id", pa.int32()),
        pa.field("fault", pa.string()),
        pa.field("domain", pa.string()),
        pa.field("value", pa.string()),
        pa.field("n", pa.int64()),
    ]
)


def parse_lists(body: str) -> tuple[str | None, list[tuple[str, str, int]]]:
    """(fault, entries) of a validation-list file ``{domain: {value: n}}``."""
    try:
        doc = loads(body)
    except (ValueError, RecursionError):
        return "syntax", []
    if not isinstance(doc, _Obj):
        return "shape", []
    entries: dict[tuple[str, str], int] = {}
    for domain, values in dict(doc).items():
        if not isinstance(values, _Obj):
            return "shape", []
        for value, n in values:
            if isinstance(n, bool) or not isinstance(n, int):
                return "shape", []
            entries[(domain, value)] = n
    return None, [(d, v, n) for (d, v), n in entries.items()]


def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: list documents (list_id, body) to (domain, value, n) rows."""
    for batch in batches:
        cols = {name: [] for name in LIST_ROW.names}
        for list_id, body in zip(batch.column("list_id").to_pylist(), batch.column("body").to_pylist()):
            fault, entries = parse_lists(body if body is not None else "")
            if fault:
                entries = [(None, None, None)]
            for d, v, n in entries:
                cols["list_id"].append(list_id)
                cols["fault"].append(fault)
                cols["domain"].append(d)
                cols["value"].append(v)
                cols["n"].append(n)
        yield pa.RecordBatch.from_pydict(cols, schema=LIST_ROW)
