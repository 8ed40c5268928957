"""Queries without reference SQL, checked against plain-Python or exact versions."""

import html
import os
import re
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from mandiflow import jobs


class _FirstTable(HTMLParser):
    """Body rows and cell texts of the first <table>, by Python's own HTML parser."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.depth = 0
        self.done = False
        self.section = None
        self.rows, self.row, self.cell = [], None, None
        self.saw_table = False

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
            self.saw_table = True
        elif self.depth and tag in ("thead", "tfoot", "tbody"):
            self.section = tag
        elif self.depth and tag == "tr" and self.section not in ("thead", "tfoot"):
            self._close_row()
            self.row = []
        elif self.depth and tag == "td" and self.row is not None:
            self._close_cell()
            self.cell = []

    def handle_endtag(self, tag):
        if self.done or not self.depth:
            return
        if tag == "td":
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag in ("thead", "tfoot", "tbody"):
            self.section = None
        elif tag == "table":
            self._close_row()
            self.done = True

    def handle_data(self, data):
        if self.cell is not None and not self.done:
            self.cell.append(data)

    def handle_entityref(self, name):
        self.handle_data(f"&{name};")

    def handle_charref(self, name):
        self.handle_data(f"&#{name};")

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            text = "".join(self.cell)
            for ent, ch in [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]:
                text = text.replace(ent, ch)
            self.row.append(" ".join(re.split(r"[\s ]+", text)).strip())
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None


def _parse(doc):
    p = _FirstTable()
    p.feed(doc or "")
    p.close()
    p._close_row()
    return p


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_rows_match_python_parser(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    pages = spark.read.parquet(f"{root}/price_pages.parquet").select("page_id", "html").collect()
    expected = {}
    for r in pages:
        for i, cells in enumerate(_parse(r.html).rows):
            expected[(r.page_id, i)] = cells
    got = {(r.page_id, r.row_pos): list(r.cells) for r in jobs.extract_table_rows(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_page_status_matches_python_parser(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    pages = spark.read.parquet(f"{root}/price_pages.parquet").select("page_id", "html").collect()
    got = {r.page_id: (r.page_status, r.modal_text, r.arrival_text) for r in jobs.extract_market_quote(spark, root).collect()}
    for r in pages:
        p = _parse(r.html)
        h3 = re.findall(r"(?s)<h3\b[^>]*>(.*?)</h3", r.html or "", flags=re.I)
        if any("No Data Available" in html.unescape(re.sub("<[^>]*>", "", t)) for t in h3):
            want = ("no_data", None, None)
        elif not p.saw_table:
            want = ("no_table", None, None)
        elif not p.rows:
            want = ("no_rows", None, None)
        elif len(p.rows[0]) < 7:
            want = ("short_row", None, None)
        else:
            want = ("ok", p.rows[0][3], p.rows[0][6])
        assert got[r.page_id] == want, r.page_id


def test_sketches_within_their_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    raw = spark.read.parquet(f"{root}/quotes_raw.parquet")
    exact = {r.batch_id: r.n for r in raw.groupBy("batch_id").agg(F.count_distinct("Date", "District", "Commodity").alias("n")).collect()}
    approx = {r.batch_id: r.approx_keys for r in jobs.approx_distinct_keys_per_batch(spark, root).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[b] - exact[b]) <= 0.05 * exact[b] for b in exact)

    prices = raw.where(F.col("Modal_Price_Rs_Qtl").isNotNull()).groupBy("Commodity").agg(
        F.sort_array(F.collect_list("Modal_Price_Rs_Qtl")).alias("v")
    ).collect()
    q = {r.Commodity: r for r in jobs.approx_modal_price_quantiles(spark, root).collect()}
    for r in prices:
        n, got = len(r.v), q[r.Commodity]
        assert got.n_prices == n
        for p, val in ((0.5, got.p50), (0.9, got.p90)):
            lo = [i for i, x in enumerate(r.v) if x == val]
            assert lo, (r.Commodity, p, val)
            assert min(abs(i + 1 - p * n) for i in (lo[0], lo[-1])) <= 0.01 * n + 1

    n_all = raw.count()
    counts = {r.District: r["count"] for r in raw.groupBy("District").count().collect()}
    busy = {r.District: r for r in jobs.approx_busy_districts(spark, root).collect()}
    for d, c in counts.items():
        if c >= 0.05 * n_all:
            assert d in busy and abs(busy[d].approx_rows - c) <= 0.005 * n_all
        if c < 0.045 * n_all:
            assert d not in busy


def test_every_key_once_in_stream_and_replay(spark, small):
    raw = spark.read.parquet(f"{small}/quotes_raw.parquet")
    keys = raw.select("Date", "District", "Commodity").distinct().count()
    out = jobs.stream_ingest_once(spark, small)
    assert out.count() == out.select("Date", "District", "Commodity").distinct().count() == keys
    feats = jobs.backfill_all_batches(spark, small)
    assert feats.count() == jobs.build_feature_table(spark, small).count()
