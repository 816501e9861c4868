"""Protobuf wire format for the organization record.

The ``Organization`` message has fields 1 to 9 in record order: 1, 7 and 9 are
int32 varints (negatives sign-extended to ten bytes), the rest UTF-8 strings
(tag, length, bytes).  Default values (0 and '') are omitted, fields are written
in ascending number.  An ``OrgList`` repeats the message as field 1; an ``OrgMap``
is field 1 of map entries (key = field 1, value = field 2).

Encoding is built from SQL expressions only (bit shifts, ``unhex`` and binary
``concat``), so it runs inside whole-stage code generation.  Decoding walks a
variable-length byte layout, which SQL cannot express; it runs as a small
Arrow-batched helper that parses each payload once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.schema import INT_FIELDS, RECORD_FIELDS

WIRE_VARINT = 0
WIRE_BYTES = 2
FIELD_NUMBERS = {f: i + 1 for i, f in enumerate(RECORD_FIELDS)}


def _byte_hex(b: Column) -> Column:
    return F.lpad(F.hex(b), 2, "0")


def varint(value: Column, max_bytes: int = 10) -> Column:
    """Base-128 varint of a bigint's 64 bits (negative values take ten bytes)."""
    x = value.cast("long")
    parts = []
    for i in range(max_bytes):
        rest = F.shiftrightunsigned(x, 7 * i)
        # Shift counts wrap at 64 on the JVM, so the last possible byte never continues.
        more = (
            F.shiftrightunsigned(x, 7 * (i + 1)) != F.lit(0) if 7 * (i + 1) < 64 else F.lit(False)
        )
        group = rest.bitwiseAND(F.lit(127)) + F.when(more, F.lit(128)).otherwise(F.lit(0))
        piece = _byte_hex(group)
        parts.append(piece if i == 0 else F.when(rest != F.lit(0), piece).otherwise(F.lit("")))
    return F.unhex(F.concat(*parts))


def _tag(field_number: int, wire: int) -> Column:
    return F.unhex(F.lit(f"{(field_number << 3) | wire:02x}"))


def int_field(field_number: int, value: Column) -> Column:
    """Tag and varint of a non-zero int; empty bytes for 0."""
    encoded = F.concat(_tag(field_number, WIRE_VARINT), varint(value.cast("long")))
    return F.when(value != F.lit(0), encoded).otherwise(F.unhex(F.lit("")))


def length_delimited(field_number: int, data: Column, keep_empty: bool = False) -> Column:
    """Tag, length and bytes of a binary value; empty bytes for an empty value.

    ``data`` appears several times in the result, so pass a column reference (or a
    cheap expression) rather than a large computed expression.
    """
    encoded = F.concat(_tag(field_number, WIRE_BYTES), varint(F.octet_length(data), 5), data)
    if keep_empty:
        return encoded
    return F.when(F.octet_length(data) > F.lit(0), encoded).otherwise(F.unhex(F.lit("")))


def string_field(field_number: int, value: Column) -> Column:
    return length_delimited(field_number, F.encode(value, "UTF-8"))


def encode_record(prefix: str | None = None) -> Column:
    """The ``Organization`` bytes of the nine record columns (defaults already filled)."""
    parts = []
    for name in RECORD_FIELDS:
        c = F.col(f"{prefix}.{name}" if prefix else name)
        n = FIELD_NUMBERS[name]
        parts.append(int_field(n, c) if name in INT_FIELDS else string_field(n, c))
    return F.concat(*parts)


def list_element(payload: Column) -> Column:
    """One ``OrgList`` element: field 1 wrapping an encoded record."""
    return length_delimited(1, payload, keep_empty=True)


def map_entry(key: Column, payload: Column) -> Column:
    """One ``OrgMap`` entry: field 1 wrapping (key = 1, value = 2)."""
    key_part = length_delimited(1, F.encode(key, "UTF-8"), keep_empty=True)
    value_part = length_delimited(2, payload, keep_empty=True)
    entry_size = F.octet_length(key_part) + F.octet_length(value_part)
    return F.concat(_tag(1, WIRE_BYTES), varint(entry_size, 5), key_part, value_part)


class MalformedMessage(ValueError):
    pass


def read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        if pos >= len(buf) or shift >= 70:
            raise MalformedMessage("truncated or overlong varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result & 0xFFFFFFFFFFFFFFFF, pos
        shift += 7


def iter_fields(buf: bytes):
    """Yield (field number, wire type, value) of a message; raise on malformed bytes."""
    pos = 0
    end = len(buf)
    while pos < end:
        key, pos = read_varint(buf, pos)
        number, wire = key >> 3, key & 7
        if number == 0:
            raise MalformedMessage("field number 0")
        if wire == 0:
            value, pos = read_varint(buf, pos)
        elif wire == 2:
            size, pos = read_varint(buf, pos)
            if pos + size > end:
                raise MalformedMessage("truncated length-delimited field")
            value = buf[pos : pos + size]
            pos += size
        elif wire == 1 or wire == 5:
            width = 8 if wire == 1 else 4
            if pos + width > end:
                raise MalformedMessage("truncated fixed-width field")
            value = buf[pos : pos + width]
            pos += width
        else:
            raise MalformedMessage(f"unsupported wire type {wire}")
        yield number, wire, value


def _int32(v: int) -> int:
    v &= 0xFFFFFFFF
    return v - (1 << 32) if v & 0x80000000 else v


def decode_record(buf: bytes) -> tuple[dict, bool]:
    """Decode an ``Organization``; returns (fields with defaults, has unknown fields)."""
    rec = {f: (0 if f in INT_FIELDS else "") for f in RECORD_FIELDS}
    unknown = False
    for number, wire, value in iter_fields(buf):
        if 1 <= number <= 9:
            name = RECORD_FIELDS[number - 1]
            if name in INT_FIELDS and wire == 0:
                rec[name] = _int32(value)
                continue
            if name not in INT_FIELDS and wire == 2:
                try:
                    rec[name] = bytes(value).decode("utf-8")
                except UnicodeDecodeError as err:
                    raise MalformedMessage("invalid UTF-8") from err
                continue
        unknown = True
    return rec, unknown


DECODED_TYPE = pa.struct(
    [pa.field("ok", pa.bool_())]
    + [pa.field(f, pa.int32() if f in INT_FIELDS else pa.string()) for f in RECORD_FIELDS]
    + [pa.field("unknown_fields", pa.bool_())]
)
DECODED_SPARK_TYPE = T.StructType(
    [T.StructField("ok", T.BooleanType())]
    + [
        T.StructField(f, T.IntegerType() if f in INT_FIELDS else T.StringType())
        for f in RECORD_FIELDS
    ]
    + [T.StructField("unknown_fields", T.BooleanType())]
)


def decode_arrow(payloads: pa.Array) -> pa.Array:
    cols: dict[str, list] = {name: [] for name in DECODED_TYPE.names}
    for raw in payloads.to_pylist():
        if raw is None:
            for name in cols:
                cols[name].append(None)
            continue
        try:
            rec, unknown = decode_record(raw)
        except MalformedMessage:
            cols["ok"].append(False)
            for f in RECORD_FIELDS:
                cols[f].append(None)
            cols["unknown_fields"].append(None)
            continue
        cols["ok"].append(True)
        for f in RECORD_FIELDS:
            cols[f].append(rec[f])
        cols["unknown_fields"].append(unknown)
    arrays = [pa.array(cols[f.name], type=f.type) for f in DECODED_TYPE]
    return pa.StructArray.from_arrays(arrays, fields=list(DECODED_TYPE))


@F.arrow_udf(DECODED_SPARK_TYPE)
def _decode_udf(payloads: pa.Array) -> pa.Array:
    return decode_arrow(payloads)


def decode_record_col(payload: Column | str) -> Column:
    """Struct of ok, the nine fields (NULL when not ok) and unknown_fields."""
    return _decode_udf(F.col(payload) if isinstance(payload, str) else payload)


PIECE_BYTES = 1 << 20


def iter_entries(read: Callable[[int], bytes]) -> Iterator[bytes]:
    """The values of field 1 of a list or map message, which ``read`` returns piece by piece.

    No more than one entry and one piece are held at a time, so the message may have any size.
    """
    buf, pos, more = b"", 0, True

    def fill(needed: int) -> None:
        nonlocal buf, pos, more
        if len(buf) - pos >= needed or not more:
            return
        pieces, held = [buf[pos:]], len(buf) - pos
        while held < needed and more:
            pieces.append(read(PIECE_BYTES))
            more = bool(pieces[-1])
            held += len(pieces[-1])
        buf, pos = b"".join(pieces), 0

    while True:
        fill(20)  # a tag and a length at their longest
        if pos == len(buf):
            return
        key, pos = read_varint(buf, pos)
        if key != (1 << 3 | WIRE_BYTES):
            raise MalformedMessage("not a record list or map")
        size, pos = read_varint(buf, pos)
        fill(size)
        if pos + size > len(buf):
            raise MalformedMessage("truncated length-delimited field")
        yield buf[pos : pos + size]
        pos += size


def map_item(entry: bytes) -> tuple[str, bytes]:
    """(key, value payload) of an ``OrgMap`` entry."""
    key, payload = "", b""
    for number, wire, value in iter_fields(entry):
        if number == 1 and wire == 2:
            key = value.decode("utf-8")
        elif number == 2 and wire == 2:
            payload = value
    return key, payload
