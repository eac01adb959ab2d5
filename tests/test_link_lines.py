"""Link-file parsing against plain Python string handling."""

from __future__ import annotations

from pyspark.sql import functions as F

from contribgraph import schemas
from contribgraph.functions.text import parse_integer, strip_ws
from contribgraph.plans import ranking_jobs as rj
from contribgraph.sources.link_files import classify_link_lines, parse_link_lines, threshold_lines
from contribgraph.sources.tables import read_table
from tests.brute import parse_line, read_int

# Made-up lines for the test: odd white space, empty fields, Unicode digits and bad counts.
MADE_UP = [
    "a@x.org\tr/one\t3",
    " a@x.org\tr/one\t 4 \r",
    "a@x.org\t\t2",
    "\tr/one\t2",
    "a@x.org\tr/one\t",
    "a@x.org\tr/one\t1.5",
    "a@x.org\tr/one\t1_000",
    "a@x.org\tr/one\t٣٤",
    "a@x.org\tr/one\t-7",
    "a@x.org\tr/one\t+0",
    "A@X.org\tR/One\t99999999999999999999",
    "only\ttwo",
    "a\tb\tc\td",
    " a@x.org\tr/one\t5 ",
    "",
]


def _check(spark, lines_df):
    rows = lines_df.collect()
    links, quarantine = parse_link_lines(lines_df)
    expected_links, expected_bad = set(), set()
    for r in rows:
        parsed = parse_line(r.line)
        if parsed[0] == "ok":
            expected_links.add((r.line_id, parsed[1], parsed[2], parsed[3]))
        elif parsed[0] == "bad_count":
            expected_bad.add(r.line_id)
    got = links.collect()
    assert len(got) == len(expected_links)
    assert {tuple(x) for x in got} == expected_links
    assert {r.line_id for r in quarantine.collect()} == expected_bad


def test_made_up_lines(spark):
    df = spark.createDataFrame([(i, "made-up.tsv", line) for i, line in enumerate(MADE_UP)], schemas.LINK_LINES)
    _check(spark, df)


def test_table_lines(spark, tiny_dir):
    _check(spark, read_table(spark, tiny_dir, "link_lines"))


def test_odd_table_lines(spark, odd_dir):
    _check(spark, read_table(spark, odd_dir, "link_lines"))


def _threshold_expected(rows, limit):
    kept, bad = set(), set()
    for r in rows:
        fields = r.line.split("\t")
        if len(fields) != 3:
            continue
        count = read_int(fields[2])
        if count is None:
            bad.add(r.line_id)
        elif count >= limit:
            kept.add((r.line_id, r.export_name, r.line))
    return kept, bad


def test_threshold_keeps_lines_unchanged(spark, tiny_dir):
    df = read_table(spark, tiny_dir, "link_lines")
    made = spark.createDataFrame([(10_000 + i, "made-up.tsv", line) for i, line in enumerate(MADE_UP)],
                                 schemas.LINK_LINES)
    df = df.unionByName(made)
    kept, bad = threshold_lines(df, 3)
    exp_kept, exp_bad = _threshold_expected(df.collect(), 3)
    assert {tuple(r) for r in kept.collect()} == exp_kept
    assert {r.line_id for r in bad.collect()} == exp_bad


def test_threshold_job_writes_text_file(spark, tiny_dir, scratch):
    out = f"{scratch}/sample"
    kept = rj.link_file_threshold(spark, tiny_dir, limit=2, out_dir=out)
    exp_kept, _ = _threshold_expected(read_table(spark, tiny_dir, "link_lines").collect(), 2)
    assert {tuple(r) for r in kept.collect()} == exp_kept
    written = sorted(r.value for r in spark.read.option("lineSep", "\n").text(f"{out}/links.txt").collect())
    assert written == sorted(line for _, _, line in exp_kept)


def test_edges_and_quarantine_do_not_read_the_lines_again(spark, tiny_dir):
    lines = read_table(spark, tiny_dir, "link_lines")
    edges, quarantine = rj.link_file_edges(lines)
    assert lines.inputFiles()
    assert not set(lines.inputFiles()) & {*edges.inputFiles(), *quarantine.inputFiles()}


def test_a_line_is_split_once_for_all_its_fields(spark):
    """Once as it is and once stripped, however many columns are made of the fields."""
    lines = spark.createDataFrame([(1, "made-up.tsv", "a@x.org\tr/one\t3")], schemas.LINK_LINES)
    plan = classify_link_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 2


def test_white_space_of_every_kind_is_stripped(spark):
    """Each character that Python strips, and some that it keeps, around a made-up value."""
    signs = [chr(c) for c in (*range(1, 0x3100), 0xFEFF, 0x1D7D8)]
    rows = spark.createDataFrame([(sign, f"{sign}{sign}a{sign}b{sign}", f"{sign}7{sign}") for sign in signs], "sign string, text string, count string")
    for r in rows.select("sign", strip_ws(F.col("text")).alias("text"), parse_integer(F.col("count")).alias("count")).collect():
        assert r.text == f"{r.sign}{r.sign}a{r.sign}b{r.sign}".strip()
        assert r["count"] == read_int(f"{r.sign}7{r.sign}")
