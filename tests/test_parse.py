import os

import pytest

from driftload.operators import parse
from driftload.sources.landing import Landing, read_landing
from tests.bruteforce import parse_all

LAYOUTS = [parse.ScanLayout(), parse.ScanLayout(3, 2), parse.ScanLayout(5, 1)]


def compare(spark, landing, layout):
    expected = parse_all(landing.lines.collect())
    parsed = parse.parse_members(landing, layout=layout)
    status = {(r.archive_id, r.member): r for r in parsed.status.collect()}
    got: dict = {}
    for r in parsed.records.collect():
        got.setdefault((r.archive_id, r.member), {})[r.record_no] = r.fields
    for key, records in expected.items():
        st = status[key]
        if records is None:
            assert not st.parses and key not in got, key
        else:
            g = got.get(key, {})
            assert st.parses and st.records == len(records), key
            assert sorted(g) == list(range(1, len(records) + 1)), key
            assert [g[i] for i in sorted(g)] == records, key
    assert set(status) == set(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("layout", LAYOUTS, ids=["default", "tiny", "no-blocks"])
def test_parse_matches_sequential_parser(spark, data_dir, scale, layout):
    compare(spark, read_landing(spark, os.path.join(data_dir, scale)), layout)


def lines_landing(spark, members: dict[str, list[bytes]]) -> Landing:
    rows = [(1, m, i + 1, raw) for m, lines in members.items() for i, raw in enumerate(lines)]
    lines = spark.createDataFrame(rows, "archive_id bigint, member string, line_no bigint, raw binary")
    empty = spark.createDataFrame([], "x int")
    return Landing(empty, empty, empty, lines, empty, empty)


def test_field_level_cases(spark):
    header = b"a|b"
    members = {
        "null.dat": [header, b"NULL|`NULL`"],
        "empty.dat": [header, b"|``"],
        "sep.dat": [header, b"`a|b`|`a``b`"],
        "crlf.dat": [header, b"`l1\r", b"l2`|x\r"],
        "spaces.dat": [header, b" pad | x"],
        "latin1.dat": [header, b"caf\xe9|a\\b"],
        "midquote.dat": [header, b"ab`c|d`e"],
        "blank.dat": [header, b"1|2", b"", b"\r", b"3|4"],
        "unterminated.dat": [header, b"1|`open", b"2|3"],
        "trailing.dat": [header, b"`a`x|1"],
        "headeronly.dat": [header],
        "lowernull.dat": [header, b"null|NULLx"],
    }
    landing = lines_landing(spark, members)
    for layout in LAYOUTS:
        parsed = parse.parse_members(landing, layout=layout)
        got = {}
        for r in parsed.records.collect():
            got.setdefault(r.member, []).append((r.record_no, r.fields))
        status = {r.member: r.parses for r in parsed.status.collect()}
        rec = {m: [f for _, f in sorted(v)] for m, v in got.items()}
        assert rec["null.dat"] == [[None, "NULL"]]
        assert rec["empty.dat"] == [["", ""]]
        assert rec["sep.dat"] == [["a|b", "a`b"]]
        assert rec["crlf.dat"] == [["l1\nl2", "x"]]
        assert rec["spaces.dat"] == [[" pad ", " x"]]
        assert rec["latin1.dat"] == [["café", "a\\b"]]
        assert rec["midquote.dat"] == [["ab`c", "d`e"]]
        assert rec["blank.dat"] == [["1", "2"], ["3", "4"]]
        assert rec["lowernull.dat"] == [["null", "NULLx"]]
        assert "unterminated.dat" not in rec and status["unterminated.dat"] is False
        assert "trailing.dat" not in rec and status["trailing.dat"] is False
        assert "headeronly.dat" not in rec and status["headeronly.dat"] is True


def test_text_decode_and_header(spark):
    members = {"h.dat": [b"\xef\xbb\xbfUser_ID| `Email` |X\r", b"a\rb\r", b"caf\xe9"]}
    landing = lines_landing(spark, members)
    texts = [r.text for r in parse.text_decode(landing).orderBy("line_no").collect()]
    assert texts == ["ï»¿User_ID| `Email` |X", "a\nb", "café"]
    header = parse.header_scan(landing).first()
    assert header.columns == ["user_id", "email", "x"]
