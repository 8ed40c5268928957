"""Weather responses and price pages built by the tests (all made up for the tests)."""

import datetime

from mandiflow import schemas
from mandiflow.operators import pages, weather
from mandiflow.operators.legacy import harmonize_legacy_layout

TS = datetime.datetime(2024, 1, 1, 6, 0, 0)


def _responses(spark, rows):
    data = [(i, "2024-01-01", "Pune", p, s, TS, b) for i, (p, s, b) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.WEATHER_RESPONSES)


def _by_id(df):
    return {r.response_id: r for r in df.collect()}


def test_primary_decoder(spark):
    rows = [
        ("primary", 200, '{"main":{"temp":30.5,"humidity":61},"rain":{"1h":1.2}}'),
        ("primary", 200, '{"main":{"temp":30.5,"humidity":61}}'),
        ("primary", 200, '{"main":{"temp":null,"humidity":61},"rain":{"1h":null}}'),
        ("primary", 200, '{"weather":[]}'),
        ("primary", 200, '{"coord": {"lon'),
        ("primary", 404, '{"main":{"temp":30.5,"humidity":61}}'),
        ("primary", 200, '{"main":{"temp":"30.5","humidity":61}}'),
        ("primary", 200, '[{"main":{"temp":1,"humidity":2}}]'),
        ("primary", None, None),
        ("primary", 200, '{"main":{"temp":30,"humidity":61},"rain":{"3h":4.0}}'),
    ]
    got = _by_id(weather.decode_primary_weather(_responses(spark, rows)))
    assert (got[0].temperature, got[0].humidity, got[0].rainfall, got[0].decoded) == (30.5, 61.0, 1.2, True)
    assert (got[1].rainfall, got[1].decoded) == (0.0, True)
    assert (got[2].temperature, got[2].humidity, got[2].rainfall, got[2].decoded) == (None, 61.0, None, True)
    for i in (3, 4, 5, 6, 7, 8):
        assert got[i].decoded is False and got[i].temperature is None and got[i].rainfall is None, i
    assert (got[9].temperature, got[9].rainfall, got[9].decoded) == (30.0, 0.0, True)


def test_legacy_decoder(spark):
    rows = [
        ("legacy", 200, '{"current":{"temp_c":"30.5"}}'),
        ("legacy", 200, "{}"),
        ("legacy", 200, '{"current":{"temp_c":"n/a"}}'),
        ("legacy", 200, '{"current":{"temp_c":null,"humidity":50}}'),
        ("legacy", 200, '{"current":{"temp_c":20,"humidity":" 45.5 ","precip_mm":1.5}}'),
        ("legacy", 200, '{"current":{"temp_c":true}}'),
        ("legacy", 429, "{}"),
        ("legacy", 200, "not json"),
    ]
    got = _by_id(weather.decode_legacy_weather(_responses(spark, rows)))
    assert (got[0].temperature, got[0].humidity, got[0].rainfall, got[0].decoded) == (30.5, 50.0, 0.0, True)
    assert (got[1].temperature, got[1].humidity, got[1].rainfall, got[1].decoded) == (25.0, 50.0, 0.0, True)
    assert (got[4].temperature, got[4].humidity, got[4].rainfall) == (20.0, 45.5, 1.5)
    for i in (2, 3, 5, 6, 7):
        assert got[i].decoded is False and got[i].temperature is None, i


def test_weather_status_and_fallback(spark):
    rows = [
        ("primary", 200, '{"main":{"temp":30.5,"humidity":61}}'),
        ("primary", 429, None),
        ("primary", 500, "{}"),
        ("legacy", None, None),
        ("legacy", 200, '{"current":{"temp_c":"n/a"}}'),
    ]
    resp = _responses(spark, rows)
    got = _by_id(weather.weather_with_status(resp))
    assert [got[i].weather_status for i in range(5)] == [
        "ok", "rate_limited", "http_error", "no_response", "unparseable"
    ]
    assert got[1].temperature is None
    fallback = spark.createDataFrame([("Pune", 25.0, 50.0, 0.0)], "District string, temperature double, humidity double, rainfall double")
    got = _by_id(weather.weather_with_status(resp, fallback))
    assert (got[0].temperature, got[0].humidity) == (30.5, 61.0)
    assert all((got[i].temperature, got[i].humidity, got[i].rainfall) == (25.0, 50.0, 0.0) for i in range(1, 5))


ROW = "<tr><td>{0}</td><td>Pune-Market-Yard</td><td>Local</td><td> {1} </td><td>1,000</td><td>3,000</td><td>{2}</td><td>01 Jan 2024</td><td>FAQ</td></tr>"
HEAD = "<thead><tr><th>Sl</th><th>Market</th></tr></thead>"


def _pages(spark, htmls):
    data = [(i, "2024-01-01", "Pune", "Onion", TS, h) for i, h in enumerate(htmls)]
    return spark.createDataFrame(data, schemas.PRICE_PAGES)


def test_page_status_and_quote(spark):
    htmls = [
        "<h3>No Data Available</h3><table>" + HEAD + "<tbody>" + ROW.format(1, "2,350", 120) + "</tbody></table>",
        "<div>Service unavailable</div>",
        "<table>" + HEAD + "<tbody></tbody></table>",
        "<table><tbody><tr><td>1</td><td>a</td><td>b</td><td>c</td><td>d</td><td>e</td></tr>"
        + ROW.format(2, "9", 9) + "</tbody></table>",
        "<TABLE class=t>" + HEAD + "<TBODY>" + ROW.format(1, "2,350", "12&nbsp;0") + ROW.format(2, "1", 1) + "</TBODY></TABLE>",
        "<table class=form><tr><td>State</td><td><select></select></td></tr></table><table>"
        + HEAD + "<tbody>" + ROW.format(1, "5", 5) + "</tbody></table>",
        "<table>" + HEAD + "<tbody><tr><td> 1\n </td><td>M</td><td>V</td><td><span>\n 3,100 </span></td>"
        "<td>x</td><td>y</td><td>1,20&amp;</td></tr></tbody></table>",
    ]
    got = {r.page_id: r for r in pages.extract_market_quote(_pages(spark, htmls)).collect()}
    assert [got[i].page_status for i in range(7)] == [
        "no_data", "no_table", "no_rows", "short_row", "ok", "short_row", "ok"
    ]
    assert (got[4].modal_text, got[4].arrival_text) == ("2,350", "12 0")
    assert (got[6].modal_text, got[6].arrival_text) == ("3,100", "1,20&")
    assert got[0].modal_text is None and got[3].arrival_text is None
    counts = {r.page_id: r.n_rows for r in pages.classify_price_pages(_pages(spark, htmls)).collect()}
    assert counts == {0: 1, 1: 0, 2: 0, 3: 2, 4: 2, 5: 1, 6: 1}
    rows = pages.extract_table_rows(_pages(spark, htmls)).where("page_id = 4").orderBy("row_pos").collect()
    assert [r.row_pos for r in rows] == [0, 1] and rows[0].n_cells == 9 and rows[0].cells[3] == "2,350"


def test_legacy_numbers(spark):
    # Made-up legacy rows with text numbers in the formats seen in the field.
    texts = [" 2,350.50 ", "1,02,500", "NR", "", None, "3430", "12a", "-5"]
    rows = [("b", "2024-01-01", "Pune", "Pune-Market-Yard", "Onion", t, t, 30.0, 50.0, 0.0) for t in texts]
    df = harmonize_legacy_layout(spark.createDataFrame(rows, schemas.QUOTES_LEGACY))
    got = [r.Modal_Price_Rs_Qtl for r in df.collect()]
    assert got == [2350.5, 102500.0, None, None, None, 3430.0, None, -5.0]


def test_assemble_records_join_weather_and_union(spark):
    from mandiflow.operators.legacy import union_batches
    from mandiflow.plans.ingest import assemble_market_records, join_weather

    quotes = spark.createDataFrame([("Pune", "Onion", 2350.5, 120.0)], "District string, Commodity string, Modal_Price_Rs_Qtl double, Arrival_Quantity_Qtl double")
    rec = assemble_market_records(quotes, "2024-01-05 06:30:00").collect()[0]
    assert (rec.Date, rec.APMC_Name, rec.Modal_Price_Rs_Qtl, rec.Min_Price_Rs_Qtl) == ("2024-01-05", "Pune-Market-Yard", 2350.5, None)
    readings = spark.createDataFrame([("2024-01-05", "Pune", 30.0, 60.0, 1.0)], "Date string, District string, temperature double, humidity double, rainfall double")
    both = union_batches(assemble_market_records(quotes, "2024-01-05 06:30:00"), assemble_market_records(quotes, "2024-01-06 06:30:00"))
    joined = {r.Date: r for r in join_weather(both, readings).collect()}
    assert joined["2024-01-05"].temperature == 30.0 and joined["2024-01-06"].temperature is None
    assert both.count() == 2


def test_quotes_from_payloads_picks_latest_page_and_reading(spark):
    from mandiflow.plans.ingest import quotes_from_payloads

    t0, t1 = TS, TS + datetime.timedelta(hours=1)
    pending = spark.createDataFrame(
        [("2024-01-01", "Pune", "Onion"), ("2024-01-01", "Pune", "Rice"), ("2024-01-02", "Satara", "Onion")],
        "Date string, District string, Commodity string",
    )
    page = "<table>" + HEAD + "<tbody>" + ROW.format(1, "{}", "{}") + "</tbody></table>"
    pages_df = spark.createDataFrame(
        [
            (1, "2024-01-01", "Pune", "Onion", t0, page.format("1,000", "10")),
            (2, "2024-01-01", "Pune", "Onion", t1, page.format("2,350.50", "1,02,500")),
            (3, "2024-01-01", "Pune", "Rice", t0, "<h3>No Data Available</h3>"),
            (4, "2024-01-01", "Pune", "Wheat", t0, page.format("9", "9")),
        ],
        schemas.PRICE_PAGES,
    )
    responses = spark.createDataFrame(
        [
            (10, "2024-01-01", "Pune", "primary", 200, t0, '{"main":{"temp":30.0,"humidity":60}}'),
            (11, "2024-01-01", "Pune", "primary", 429, t1, None),
            (12, "2024-01-02", "Satara", "legacy", 500, t0, None),
        ],
        schemas.WEATHER_RESPONSES,
    )
    got = {
        (r.Date, r.District, r.Commodity): r
        for r in quotes_from_payloads(pending, pages_df, responses).collect()
    }
    assert len(got) == 3
    onion = got[("2024-01-01", "Pune", "Onion")]
    assert (onion.Modal_Price_Rs_Qtl, onion.Arrival_Quantity_Qtl, onion.page_status) == (2350.5, 102500.0, "ok")
    assert (onion.temperature, onion.weather_status, onion.APMC_Name) == (30.0, "ok", "Pune-Market-Yard")
    rice = got[("2024-01-01", "Pune", "Rice")]
    assert (rice.page_status, rice.Modal_Price_Rs_Qtl, rice.weather_status) == ("no_data", None, "ok")
    satara = got[("2024-01-02", "Satara", "Onion")]
    assert (satara.page_status, satara.weather_status, satara.temperature) == ("no_page", "http_error", None)


def test_weather_body_must_be_one_object(spark):
    """Bodies with text behind the JSON value, or a ``current`` that is no object (made up)."""
    from mandiflow.operators.weather import weather_with_status

    reading = '{"main":{"temp":1,"humidity":2}}'
    bodies = [
        ("primary", reading, "ok"),
        ("primary", reading + " <html>", "unparseable"),
        ("primary", "{},{}", "unparseable"),
        ("legacy", '{}{"current":', "unparseable"),
        ("legacy", '{"current":null}', "unparseable"),
        ("legacy", '{"current":"down"}', "unparseable"),
        ("legacy", "{}", "ok"),
    ]
    rows = [(i, "2024-01-01", "D", p, 200, None, b) for i, (p, b, _) in enumerate(bodies)]
    schema = "response_id long, Date string, District string, provider string, status int, fetched_at timestamp, body string"
    found = {r["response_id"]: r["weather_status"] for r in weather_with_status(spark.createDataFrame(rows, schema)).collect()}
    assert found == {i: status for i, (_, _, status) in enumerate(bodies)}


def test_no_data_heading_with_markup(spark):
    from mandiflow.functions.html import no_data_heading

    pages = [("<h3>No <b>Data</b> Available</h3>", True), ("<h3>Prices</h3>No Data Available", False), (None, False)]
    df = spark.createDataFrame(pages, "html string, expected boolean")
    assert all(r.found == r.expected for r in df.select(no_data_heading("html").alias("found"), "expected").collect())
