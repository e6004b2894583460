"""Raw-line parsing, quarantine reasons, CSV reading and file sinks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fundflow.sources import files
from fundflow.sources.lines import parse_ledger_lines
from fundflow.sources.schema import LINES_SCHEMA

HEADER = ("user_id,report_date,tBalance,yBalance,total_purchase_amt,direct_purchase_amt,purchase_bal_amt,"
          "purchase_bank_amt,total_redeem_amt,consume_amt,transfer_amt,tftobal_amt,tftocard_amt,share_amt,"
          "category1,category2,category3,category4")

# Made-up raw lines covering each acceptance rule.
RAW = [
    HEADER + "\r",
    "1,20140801,5,5,10,10,0,10,0,0,0,0,0,0,,,,",
    "1,20140801,5,5,10,10,0,10,0,0,0,0,0,0,,,,",          # repeat: kept
    HEADER,                                              # header mid-file: dropped
    "",                                                  # blank: dropped
    "2,20140802,7,7,1,1,0,1,3\r",                       # nine fields and a CR: accepted
    "3,20140802,7",                                      # short
    "4,20140931,7,7,1,1,0,1,3",                          # impossible date
    "5,2014-08-02,7,7,1,1,0,1,3",                        # other date format
    "6,20140802, 7,7,1,1,0,1,3",                         # padded number
    "7,20140802,7,7,12.5,1,0,1,3",                       # decimal point
    "8,20140802,7,7,1e3,1,0,1,3",                        # exponent
    "9,20140802,7,7,99999999999999999999,1,0,1,3",       # beyond 64 bits
    "abc,20140802,7,7,1,1,0,1,3",                        # bad user id
    "10,20140802,7,7,1,1,0,1,3,0,0,0,0,0,,,,,extra-field-ignored",
    "11,20140802,7,7,,,,,3",                             # empty amounts: null
    "12,20140802,7,7,-4,1,0,1,3",                        # negative: fine
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i + 1, "a.csv", i + 1, text) for i, text in enumerate(RAW)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_accepted_and_quarantined(lines):
    accepted, quarantined = parse_ledger_lines(lines)
    acc = {r.line_id: r for r in accepted.collect()}
    assert sorted(acc) == [2, 3, 6, 15, 16, 17]
    assert acc[6].total_redeem_amt == 3 and acc[6].consume_amt is None
    assert acc[16].total_purchase_amt is None and acc[16].total_redeem_amt == 3
    assert acc[17].total_purchase_amt == -4
    assert acc[2].report_date == dt.date(2014, 8, 1)
    reasons = {r.line_id: r.reason for r in quarantined.collect()}
    assert reasons == {7: "short", 8: "bad_date", 9: "bad_date", 10: "bad_number", 11: "bad_number",
                       12: "bad_number", 13: "bad_number", 14: "bad_number"}


def test_every_body_line_lands_once(lines):
    accepted, quarantined = parse_ledger_lines(lines)
    ids = [r.line_id for r in accepted.select("line_id").collect()] + \
          [r.line_id for r in quarantined.select("line_id").collect()]
    assert sorted(ids) == [i for i in range(2, 18) if i not in (4, 5)]


def test_quarantine_keeps_the_stored_line(spark):
    rows = [(1, "b.csv", 1, HEADER), (2, "b.csv", 2, "1,2\r")]
    _, q = parse_ledger_lines(spark.createDataFrame(rows, LINES_SCHEMA))
    assert [(r.line, r.reason) for r in q.collect()] == [("1,2\r", "short")]


def test_numbered_lines_across_files(spark, scratch):
    folder = os.path.join(scratch, "text")
    os.makedirs(folder)
    for name, n in (("x.csv", 5), ("y.csv", 3)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(f"{name}-{i}" for i in range(1, n + 1)) + "\n")
    got = {(r.source_file, r.line_no, r.line) for r in files.read_numbered_lines(spark, folder).collect()}
    assert got == {(n, i, f"{n}-{i}") for n, k in (("x.csv", 5), ("y.csv", 3)) for i in range(1, k + 1)}


def test_numbered_lines_when_a_file_is_split(spark, scratch):
    folder = os.path.join(scratch, "big")
    os.makedirs(folder)
    with open(os.path.join(folder, "big.csv"), "w") as fh:
        fh.write("\n".join(f"line-{i:06d}" for i in range(1, 20001)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        numbered = files.read_numbered_lines(spark, folder)
        assert numbered.rdd.getNumPartitions() > 1
        bad = numbered.filter(F.col("line") != F.format_string("line-%06d", F.col("line_no"))).count()
        assert bad == 0 and numbered.count() == 20000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_by_header_casts_leniently(spark, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    body = [HEADER, "1,20140801,5,5,10,10,0,10,0", HEADER, " 7 ,20140802,x,5,12.5,1,0,1,3", "9,20140230,5"]
    with open(os.path.join(folder, "f.csv"), "w") as fh:
        fh.write("\n".join(body) + "\n")
    got = [tuple(r) for r in files.load_csv_by_header(spark, folder).collect()]
    assert got == [(1, dt.date(2014, 8, 1), 5, 10, 10, 0),
                   (None, None, None, None, None, None),
                   (7, dt.date(2014, 8, 2), None, None, 1, 3),
                   (9, None, 5, None, None, None)]


def test_each_csv_file_has_its_own_header(spark, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    for name, text in (("a.csv", "user_id,report_date,tBalance\n1,20140801,5\n   \n\n"),
                       ("b.csv", "report_date,total_redeem_amt,USER_ID\n20140802,7,2,9\n")):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    got = sorted((tuple(r) for r in files.load_csv_by_header(spark, folder).collect()), key=str)
    assert got == [(1, dt.date(2014, 8, 1), 5, None, None, None), (2, dt.date(2014, 8, 2), None, None, None, 7),
                   (None, None, None, None, None, None)]


def test_text_sink_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([("a",)], "value string")
    path = os.path.join(scratch, "out")
    files.write_text(df, path)
    with pytest.raises(Exception):
        files.write_text(df, path)


def test_flow_lines_round_trip(spark, scratch):
    daily = spark.createDataFrame([(dt.date(2014, 8, 1), 40, -3), (dt.date(2014, 8, 2), 0, 7)],
                                  "report_date date, purchase long, redeem long")
    path = os.path.join(scratch, "flow")
    files.write_text(files.flow_lines(daily), path, single_file=True)
    parts = [p for p in os.listdir(path) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0])) as fh:
        assert sorted(fh.read().splitlines()) == ["20140801 40 -3", "20140802 0 7"]


def test_forecast_compaction_recovers_exponent_values(spark, scratch):
    src = os.path.join(scratch, "parts")
    os.makedirs(src)
    # Made-up forecast parts in the exponent form a double-typed writer produces.
    with open(os.path.join(src, "part-1.csv"), "w") as fh:
        fh.write("report_date,purchase,redeem\n20140902,3.2114614E8,2.96189116E8\n")
    with open(os.path.join(src, "part-0.csv"), "w") as fh:
        fh.write("report_date,purchase,redeem\n20140901,3.2046343E8,2.95371657E8\n")
    dst = os.path.join(scratch, "merged")
    files.compact_forecast_csv(spark, src, dst)
    parts = [p for p in os.listdir(dst) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(dst, parts[0])) as fh:
        assert fh.read().splitlines() == ["20140901,320463430,295371657", "20140902,321146140,296189116"]


def test_compaction_makes_one_file_with_the_same_lines(spark, scratch):
    src, dst = os.path.join(scratch, "parts"), os.path.join(scratch, "one")
    lines = spark.createDataFrame([(f"l{i}",) for i in range(50)], "value string").repartition(5)
    files.write_text(lines, src)
    files.compact_text(spark, src, dst)
    parts = [p for p in os.listdir(dst) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(dst, parts[0])) as fh:
        assert sorted(fh.read().splitlines()) == sorted(f"l{i}" for i in range(50))
    with pytest.raises(Exception):
        files.compact_text(spark, src, dst)


def test_ingested_table_schema_matches_classified_lines(lines):
    from fundflow.sources.lines import classify_ledger_lines
    from fundflow.sources.schema import INGESTED_SCHEMA
    got = [(f.name, f.dataType) for f in classify_ledger_lines(lines).schema.fields]
    assert got == [(f.name, f.dataType) for f in INGESTED_SCHEMA.fields]


def test_ingest_rerun_replaces(spark, data_root, scratch):
    from fundflow.plans import jobs
    out = f"{scratch}/ingest"
    first = [df.count() for df in jobs.read_ingested(spark, jobs.ingest_ledger_lines(spark, f"{data_root}/odd", out))]
    again = [df.count() for df in jobs.read_ingested(spark, jobs.ingest_ledger_lines(spark, f"{data_root}/odd", out))]
    assert first == again and first[0] > 0
