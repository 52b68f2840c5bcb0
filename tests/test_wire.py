"""The wire line: encoding then decoding gives back every value, and lines
that cannot be stored get the right reason."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F, types as T

from issuelens.functions.wire import DECODED_FIELDS, encode_wire
from issuelens.operators import ingest
from issuelens.schemas import MESSAGE_SCHEMA

AWKWARD = [
    "a, b", 'say "hi"', "line\nbreak", "tab\there", "back\\slash", "trailing\\", "[brackets]",
    "  padded  ", "emoji 🎉", "Ωmega ünïcode", "null", "NULL", "", None, "{\"json\": 1}", "\r\n", "\u0000x",
]

TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in DECODED_FIELDS])


def _decode(spark, values):
    rows = [(i, None, v.encode("utf-8") if v is not None else None, None) for i, v in enumerate(values)]
    return ingest.decode_wire_lines(spark.createDataFrame(rows, MESSAGE_SCHEMA))


def test_awkward_text_round_trips(spark):
    rows = []
    for i, text in enumerate(AWKWARD):
        fields = [str(100 + i)] + [text] * 10 + ["2024-03-04T00:00:00Z"]
        rows.append(tuple(fields))
    df = spark.createDataFrame(rows, TEXT_SCHEMA)
    encoded = df.select(encode_wire([F.col(c) for c in DECODED_FIELDS]).alias("v")).collect()
    for row, original in zip(encoded, rows):
        assert json.loads("[" + row["v"] + "]") == list(original)
    decoded = _decode(spark, [r["v"] for r in encoded]).orderBy("offset").collect()
    for got, original in zip(decoded, rows):
        assert tuple(got[c] for c in DECODED_FIELDS) == original
        assert got["reason"] is None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(max_size=30)), min_size=10, max_size=10))
def test_any_text_round_trips(spark, texts):
    original = ("7",) + tuple(texts) + ("2024-03-04T00:00:00Z",)
    df = spark.createDataFrame([original], TEXT_SCHEMA)
    line = df.select(encode_wire([F.col(c) for c in DECODED_FIELDS])).first()[0]
    got = _decode(spark, [line]).first()
    assert tuple(got[c] for c in DECODED_FIELDS) == original


def test_reasons(spark):
    good = '"5","a/b","IssuesEvent","opened","u","t",null,"open",null,"c",null,"2024-03-04T00:00:00Z"'
    values = [
        good,
        good[:40],  # truncated
        good + ',"extra"',  # 13 fields
        good.split(",", 1)[1],  # 11 fields
        good.replace('"5"', "5"),  # a number, not a string
        good.replace('"5"', '"x"'),
        good.replace('"5"', "null"),
        good.replace('"2024-03-04T00:00:00Z"', "null"),
        good.replace('"5"', '"3104471905"'),
        good.replace('"5"', '"99999999999999999999"'),
        "",
        None,
    ]
    got = {r["offset"]: (r["reason"], r["repoid"]) for r in _decode(spark, values).collect()}
    assert got == {
        0: (None, 5),
        1: ("bad_line", None),
        2: ("bad_line", None),
        3: ("bad_line", None),
        4: ("bad_line", None),
        5: ("bad_repo_id", None),
        6: ("bad_repo_id", None),
        7: ("no_eventtime", 5),
        8: (None, 3104471905),
        9: ("bad_repo_id", None),
        10: ("bad_line", None),
        11: ("bad_line", None),
    }


def test_text_null_stays_text_and_json_null_is_null(spark):
    line = '"5","null",null,"a","u","t",null,"open",null,"c",null,"e"'
    got = _decode(spark, [line]).first()
    assert got["reponame"] == "null" and got["eventtype"] is None


def test_stored_rows_round_trip_through_wire(spark, tables_root):
    folder = str(tables_root / "odd")
    from issuelens.plans import queries

    encoded = queries.encode_wire_lines(spark, folder)
    log = queries.issue_events_deduplicated(spark, folder)
    expected = {r["seq"]: r for r in spark.read.parquet(f"{folder}/issue_log.parquet").collect()}
    for row in encoded.collect():
        values = json.loads("[" + row["value"] + "]")
        stored = expected[row["seq"]]
        want = [None if stored["repoid"] is None else str(stored["repoid"])] + [
            stored[c] for c in DECODED_FIELDS[1:]
        ]
        assert values == want
    assert encoded.count() == len(expected)
    assert log.count() <= len(expected)
