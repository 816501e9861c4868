import pytest
from pyspark.sql import functions as F

from keyloom.functions.fnv import fnv1a64, fnv1a64_col, hash_hex, unsigned_mod
from keyloom.functions.protobuf import MalformedMessage, decode_record, encode_record, list_element
from keyloom.operators.payloads import decode_payloads, encode_payloads, integrity

# Published FNV-1a 64-bit test vectors plus case and UTF-8 keys.
VECTORS = [
    ("", "cbf29ce484222325", 5),
    ("a", "af63dc4c8601ec8c", 12),
    ("foobar", "85944171f73967e8", 8),
    ("k0", "08be0e07b562230e", 14),
    ("K0", "092a8e07b5be1b6e", 14),
    ("Zürich", "0ef841596f67fdc0", 0),
]
RECORD_DDL = (
    "index int, org string, name string, website string, country string, "
    "description string, founded int, industry string, noEmp int"
)


def test_fnv_vectors_on_driver():
    for key, hx, shard in VECTORS:
        assert f"{fnv1a64(key):016x}" == hx
        assert fnv1a64(key) % 32 == shard


def test_fnv_vectors_in_spark(spark):
    df = spark.createDataFrame([(k,) for k, _, _ in VECTORS] + [("x" * 300,)], "org string")
    h = fnv1a64_col("org")
    got = {
        r.org: (r.h, r.s, r.s7)
        for r in df.select("org", hash_hex(h).alias("h"), unsigned_mod(h, 32).alias("s"), unsigned_mod(h, 7).alias("s7")).collect()
    }
    for key, hx, shard in VECTORS:
        assert got[key][:2] == (hx, shard)
        assert got[key][2] == fnv1a64(key) % 7
    assert got["x" * 300][0] == f"{fnv1a64('x' * 300):016x}"


def test_protobuf_byte_vectors(spark):
    rows = [
        (1, "a", "", "", "", "", 0, "", 0),
        (300, "ab", "", "", "", "", 0, "", 0),
        (-1, "a", "", "", "", "", 0, "", 0),
        (0, "", "", "", "", "", 0, "", 0),
    ]
    df = spark.createDataFrame(rows, RECORD_DDL)
    out = [
        (bytes(r.rec).hex(), bytes(r.elem).hex())
        for r in df.select(encode_record().alias("rec"), list_element(encode_record()).alias("elem")).collect()
    ]
    assert out == [
        ("0801120161", "0a050801120161"),
        ("08ac0212026162", "0a0708ac0212026162"),
        ("08ffffffffffffffffff01120161", "0a0e08ffffffffffffffffff01120161"),
        ("", "0a00"),
    ]


def test_decoder_faults():
    with pytest.raises(MalformedMessage):
        decode_record(bytes.fromhex("08ff"))
    with pytest.raises(MalformedMessage):
        decode_record(bytes.fromhex("1205616263"))
    with pytest.raises(MalformedMessage):
        decode_record(bytes.fromhex("1202ff61"))
    rec, unknown = decode_record(bytes.fromhex("08017801"))
    assert rec["index"] == 1 and unknown
    rec, _ = decode_record(bytes.fromhex("08010802"))
    assert rec["index"] == 2


def test_encode_decode_round_trip(spark, odd):
    from keyloom.operators.records import latest_by_key

    latest = latest_by_key(spark.read.parquet(f"{odd}/org_changes.parquet"))
    decoded = decode_payloads(encode_payloads(latest))
    cols = ["index", "org", "name", "website", "country", "description", "founded", "industry", "noEmp"]
    assert decoded.where(~F.col("ok")).count() == 0
    assert latest.select(*cols).exceptAll(decoded.select(*cols)).count() == 0


def test_integrity_classes(spark):
    bucket = spark.createDataFrame(
        [
            ("a", bytes.fromhex("0801120161")),
            ("b", b""),
            ("c", bytes.fromhex("08ff")),
            ("d", bytes.fromhex("0801120161")),
            ("a2", bytes.fromhex("12026132780f")),
        ],
        "key string, payload binary",
    )
    got = {r.key: r.status for r in integrity(bucket).collect()}
    assert got == {"a": "ok", "b": "empty", "c": "corrupt", "d": "key_mismatch", "a2": "unknown_fields"}
