"""XML log fields: fixed edge cases and a brute-force comparison with the standard-library parser."""

import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from kinora.functions.dates import parse_log_date
from kinora.functions.xml import PLAIN_DOCUMENT, with_log_fields
from kinora.sources import feeds
from tests.conftest import tables


def wrap(inner, root="r"):
    return f"<{root}><log>{inner}</log></{root}>"


# (payload, expected status, expected os)
CASES = [
    (wrap("<device>Mobile</device>"), "ok", None),
    (wrap("<os/>"), "ok", None),
    (wrap("<os>A</os><os>B</os>"), "ok", "A"),
    ("<r><log><device>x</device></log><log><os>B</os></log></r>", "ok", "B"),
    ("<r><log><os/></log><log><os>B</os></log></r>", "ok", None),
    (wrap("<os/><os>B</os>"), "ok", None),
    (wrap("<os> A </os>"), "ok", " A "),
    (wrap("<os>007</os>"), "ok", "007"),
    (wrap('<os v="1">A</os>'), "ok", "A"),
    (wrap("<os>A&amp;B</os>"), "ok", "A&B"),
    (wrap("<os>A<![CDATA[<B]]></os>"), "ok", "A<B"),
    (wrap("<os>A<b>x</b>C</os>"), "ok", "A"),
    (wrap("<os>a\r\nb</os>"), "ok", "a\nb"),
    ("<log><os>A</os></log>", "ok", None),
    ('<r xmlns="urn:x"><log><os>A</os></log></r>', "ok", None),
    ("<r><log><os>A</os></log>", "malformed", None),
    ("<r><log><os>A</os></log></r>trailing", "malformed", None),
    ("<r><log><os>A</os></log></r><r/>", "malformed", None),
    ("<r><log><os>A</os></log></x>", "malformed", None),
    (wrap("<os>A]]>B</os>"), "malformed", None),
    (None, "null_payload", None),
    (wrap("<os>Linux</os>", root="entry"), "ok", "Linux"),
    (wrap("<os>Linux</os>", root="os"), "ok", "Linux"),
]


def test_edge_cases(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(CASES)], "i int, log string")
    rows = {r.i: r for r in with_log_fields(df, "log", "p").select("i", "p").collect()}
    for i, (payload, status, os_value) in enumerate(CASES):
        assert rows[i].p.status == status, (payload, rows[i].p)
        assert rows[i].p.os == os_value, (payload, rows[i].p)


def test_plain_text_is_all_but_markup_and_control_characters(spark):
    other = {*"<&]\r\ufffe\uffff", *map(chr, range(32))} - {"\t", "\n"}
    points = [p for p in (*range(0x10000), 0x10000, 0x1F600, 0x10FFFF) if not 0xD800 <= p < 0xE000]
    df = spark.createDataFrame([(p, wrap(f"<os>a{chr(p)}b</os>")) for p in points], "point int, log string")
    irregular = df.where(~F.col("log").rlike(PLAIN_DOCUMENT)).collect()
    assert {chr(row.point) for row in irregular} == other


def test_documents_are_matched_once(spark):
    df = spark.createDataFrame([(wrap("<os>A</os>"),)], "log string")
    read = with_log_fields(df, "log", "p").select("p.*")
    assert read._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def brute_force_fields(payload):
    """Brute force: the standard-library parser on every document."""
    if payload is None:
        return ("null_payload",) + (None,) * 6
    try:
        root = ET.fromstring(payload)
    except ET.ParseError:
        return ("malformed",) + (None,) * 6
    out = []
    for name in ["logDate", "device", "os", "location", "ipAddress", "phoneNumber"]:
        texts = [e.text for e in root.findall("log/" + name)]
        value = texts[0] if texts else None
        out.append(value if value else None)
    return ("ok",) + tuple(out)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_standard_library_parser(spark, data_dir, scale):
    raw = feeds.read_review_logs(spark, tables(data_dir, scale))
    parsed = with_log_fields(raw, "log", "p").select("log", "p", F.col("log").rlike(PLAIN_DOCUMENT).alias("plain"))
    rows = parsed.collect()
    plain = 0
    for row in rows:
        plain += bool(row.plain)
        assert tuple(row.p) == brute_force_fields(row.log), row.log
    assert plain > 0.8 * len(rows)


def test_log_dates(spark):
    texts = ["04-25-2021", "02-30-2021", "2021-04-25", "4-5-2021", " 05-06-2021", "junk", "", None, "12-31-2021"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_log_date(F.col("t")).alias("d")).collect()]
    assert [str(d) if d else None for d in got] == ["2021-04-25", None, None, None, None, None, None, None, "2021-12-31"]


def test_quarantine_pass_equals_full_parse(spark, data_dir):
    from collections import Counter

    from kinora.operators.logs import quarantine_raw_logs, quarantined_logs, read_logs

    for scale in ("odd", "sf0.01"):
        raw = feeds.read_review_logs(spark, tables(data_dir, scale))
        fast = Counter(tuple(r) for r in quarantine_raw_logs(raw).collect())
        full = Counter(tuple(r) for r in quarantined_logs(read_logs(raw)).collect())
        assert fast == full and len(full) > 0
