import random

from pyspark.sql import functions as F

from keyloom.operators.csv_import import import_folder
from keyloom.session import scratch_path
from keyloom.sinks import versioned


def plain_records(lines):
    """(start line, sound, fields) of each record, read one character after another.

    A fault ends the record with its line; an unclosed quote takes all lines to the end.
    """
    out, at = [], 0
    while at < len(lines):
        if lines[at] == "":
            at += 1
            continue
        start, fields, field, state = at, [], "", "begin"
        while True:
            for c in lines[at]:
                if state == "begin" and c == '"':
                    state = "quoted"
                elif state == "quoted":
                    state, field = ("closing", field) if c == '"' else (state, field + c)
                elif c == ",":
                    fields, field, state = [*fields, field], "", "begin"
                elif state == "closing" and c == '"':
                    state, field = "quoted", field + c
                elif state == "closing" or c == '"':
                    state = "fault"
                    break
                else:
                    state, field = "bare", field + c
            at += 1
            if state != "quoted" or at == len(lines):
                break
            field += "\n"
        out.append((start + 1, state not in ("fault", "quoted"), [*fields, field]))
    return out


def test_import_sets_bad_records_aside(spark):
    good = "1,K1,Name,web,Land,text,1999,Trade,5"
    files = {
        "a/one.csv": ["i,o,n,w,c,d,f,s,e", good, good.replace("text", 'te"xt'), "1,2", "", good.replace("5", "x"), good.replace("5", "4294967297"), good],
        "two.csv": ["i,o,n,w,c,d,f,s,e", good.replace("text", '"never'), good, good],
        "b c+d.csv": ["i,o,n,w,c,d,f,s,e\r", good.replace("text", '"kept\r\nhere"') + "\r", ""],
    }
    path, root = scratch_path(spark, "csv"), scratch_path(spark, "imported")
    from pathlib import Path

    for name, lines in files.items():
        file = Path(path.removeprefix("file:")) / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes("\n".join(lines).encode())
    found = {(r.file_name, r.record_no): r for r in import_folder(spark, path, root).collect()}
    assert {k: (r.line_no, r.reason, r.noEmp) for k, r in found.items()} == {
        ("a/one.csv", 1): (2, None, 5), ("a/one.csv", 2): (3, "quote", None), ("a/one.csv", 3): (4, "fields", None),
        ("a/one.csv", 4): (6, "integer", None), ("a/one.csv", 5): (7, "range", None), ("a/one.csv", 6): (8, None, 5),
        ("two.csv", 1): (2, "quote", None), ("b c+d.csv", 1): (2, None, 5),
    }
    assert found["b c+d.csv", 1].description == "kept\r\nhere"
    aside = versioned.read_current(spark, f"{root}/quarantine").where(F.col("file_name") == "two.csv")
    assert [r.text for r in aside.orderBy("line_no").collect()] == files["two.csv"][1:]
