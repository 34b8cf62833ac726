"""Column rules on hand-made edge cases: lot lines, URLs, listing texts, VINs, file names."""

import datetime as dt


from gavel.functions import lots, prices, urls, vin
from gavel.operators import ingest

VIN = "1HGCM82633A004352"


def test_lot_lines_first_match_rules(spark):
    text = "\n".join(
        [
            "# YEAR MAKE PLATE# ST VEHICLE ID LIENHOLDER",
            f"1 2003 HONDA ABC1234 NY {VIN} ALLY BANK",
            f"2 2015 TOYOTA ABC1234 NJ {VIN}",
            f"3 2012 VW ABC1234 PA {VIN} --",
            f"104 1959 FORD NY {VIN}",
            f"5 2020 KIA NY {VIN}99",
            f"6 2003 BMW NY {VIN} A {VIN} B",
            f"7 2003 BMW NY {VIN.lower()}",
        ]
    )
    df = spark.createDataFrame([("u", text)], "url string, text string")
    got = {r["line_no"]: r for r in ingest.parse_lot_lines(df).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    expect = {
        1: (1, 2003, "ABC1234", "NY", "ALLY BANK"),
        2: (2, 2015, "TOYOTA", "NJ", None),
        3: (3, 2012, "ABC1234", "VW", None),
        4: (None, None, None, "NY", None),
        5: (5, 2020, None, "NY", "99"),
        6: (6, 2003, None, "NY", "A"),
    }
    for line_no, (lot, year, plate, state, lien) in expect.items():
        row = got[line_no]
        assert (row["lot_number"], row["model_year"], row["license_plate"], row["state"], row["lienholder_name"]) == (
            lot, year, plate, state, lien,
        ), line_no
        assert row["vin"] == VIN and row["make"] is None


def test_url_rules(spark):
    cases = [
        ("auction-050324-brooklyn.pdf", dt.date(2024, 5, 3), "ok", "brooklyn", 1),
        ("auction-05032024-2-queens.pdf", dt.date(2024, 5, 3), "ok", "queens", 2),
        ("auction_1122024_3_bronx.pdf", dt.date(2024, 11, 2), "ok", "bronx", 3),
        ("auction-010169-queens-bronx-2.pdf", dt.date(1969, 1, 1), "ok", "bronx", 1),
        ("auction-050324-12-Staten-Island.pdf", dt.date(2024, 5, 3), "ok", None, 1),
        ("auction-20240503-bronx.pdf", None, "invalid_date", "bronx", 1),
        ("auction-bronx.pdf", None, "missing_date", "bronx", 1),
        ("auction-023024-bronx.pdf", None, "invalid_date", "bronx", 1),
        ("auction-123168-bronx.pdf", dt.date(2068, 12, 31), "ok", "bronx", 1),
        ("auction-1234567890-x.pdf", None, "invalid_date", None, 1),
        ("auction-1112024-x.pdf", dt.date(2024, 11, 1), "ok", None, 1),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "url string")
    got = {
        r["url"]: r
        for r in df.select(
            "url",
            urls.auction_date_from_url("url").alias("d"),
            urls.date_status("url").alias("s"),
            urls.borough_from_url("url").alias("b"),
            urls.location_order_from_url("url").alias("o"),
        ).collect()
    }
    for url, date, status, borough, order in cases:
        row = got[url]
        assert (row["d"], row["s"], row["b"], row["o"]) == (date, status, borough, order), url


def test_price_mileage_and_slug(spark):
    price_cases = [("$12,500", 12500), ("$0", 0), ("$12,500.00", None), ("Call", None), ("-5", None), ("", None), (None, None)]
    mileage_cases = [("45,000 mi.", 45000), ("45K mi.", None), ("12 miles", None), ("12,000 mi", 12000)]
    slug_cases = [("Mercedes-Benz", "mercedesbenz"), ("F-150", "f150"), ("Citroën", "citroën"), ("A_B", "a_b"), ("Élan", "élan")]
    p = spark.createDataFrame(price_cases, "t string, e long").select(prices.parse_price("t").alias("g"), "e").collect()
    assert all(r["g"] == r["e"] for r in p)
    m = spark.createDataFrame(mileage_cases, "t string, e long").select(prices.parse_mileage("t").alias("g"), "e").collect()
    assert all(r["g"] == r["e"] for r in m)
    s = spark.createDataFrame(slug_cases, "t string, e string").select(prices.slug("t").alias("g"), "e").collect()
    assert all(r["g"] == r["e"] for r in s)


def test_search_url_null_key(spark):
    df = spark.createDataFrame([("KORVIK-HALE", "NOVA_LINE", "Not Applicable"), (None, "X", "2020")], "make string, model string, year string")
    rows = df.select(prices.listing_search_url("make", "model", "year").alias("u")).collect()
    assert rows[0]["u"] == (
        "https://www.listings.example/results?make=korvikhale&model=nova_line&zip=10706"
        "&localization=country&minyear=Not Applicable&maxyear=Not Applicable"
    )
    assert rows[1]["u"] is None


def _check_digit(v: str):
    values = {**{str(d): d for d in range(10)}}
    for letters, start in (("ABCDEFGH", 1), ("JKLMN", 1), ("STUVWXYZ", 2)):
        for i, ch in enumerate(letters):
            values[ch] = start + i
    values["P"], values["R"] = 7, 9
    weights = [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2]
    r = sum(values[c] * w for c, w in zip(v, weights)) % 11
    return "X" if r == 10 else str(r)


def test_vin_check_digit_matches_brute_force(spark):
    samples = [VIN, "11111111111111111", "1M8GDM9AXKP042788", "1HGCM82633A004353", "1HGCM82633A00435", "1HGCM82633A00435I", None]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    rows = df.select("v", vin.is_well_formed("v").alias("wf"), vin.check_digit_ok("v").alias("ok")).collect()
    for r in rows:
        v = r["v"]
        well = v is not None and len(v) == 17 and all(c.isdigit() or (c.isupper() and c not in "IOQ") for c in v)
        assert r["wf"] == well, v
        assert r["ok"] == (v[8] == _check_digit(v) if well else None), v
    assert {r["v"]: r["ok"] for r in rows}[VIN] is True


def test_document_filename(spark):
    cases = [
        (None, "https://x.example/a/b/c.pdf", "c.pdf"),
        ('attachment; filename="c d.pdf"', "https://x.example/c.pdf", '"c d.pdf"'),
        ("attachment; filename=e.pdf", "https://x.example/c.pdf", "e.pdf"),
        ("inline", "https://x.example/c.pdf", None),
    ]
    df = spark.createDataFrame(cases, "cd string, url string, e string")
    rows = df.select(urls.document_filename("cd", "url").alias("g"), "e").collect()
    assert all(r["g"] == r["e"] for r in rows)


def test_digits_to_int(spark):
    cases = [("12", 12), ("012", 12), ("12\n", None), (" 12", None), ("-1", None), ("99999999999", None), (None, None)]
    df = spark.createDataFrame(cases, "t string, e int")
    assert all(r["g"] == r["e"] for r in df.select(lots.digits_to_int("t").alias("g"), "e").collect())


def _strptime_date(token: str):
    fmt = "%m%d%y" if len(token) == 6 else "%m%d%Y"
    try:
        return dt.datetime.strptime(token, fmt).date()
    except ValueError:
        return None


def test_url_dates_agree_with_strptime(spark):
    import random

    rng = random.Random(7)
    tokens = {"000000", "123168", "010169", "022924", "022925", "1112024", "02292024", "02292023", "12312024", "00000001"}
    for length in (6, 7, 8):
        for _ in range(10_000):
            tokens.add("".join(rng.choice("0123456789") for _ in range(length)))
    df = spark.createDataFrame([(f"https://h.example/a/auction-{t}-x.pdf", t) for t in sorted(tokens)], "url string, token string")
    rows = df.select("token", urls.auction_date_from_url("url").alias("d")).collect()
    mismatches = [(r["token"], r["d"], _strptime_date(r["token"])) for r in rows if r["d"] != _strptime_date(r["token"])]
    assert not mismatches, mismatches[:10]


def test_slug_agrees_with_python_on_all_names(spark):
    import re

    from support import tables_dir

    names = set()
    for scale in ("sf0.1", "odd"):
        folder = tables_dir(scale)
        for table, cols in (("auction_list_decoded", ["make", "model"]), ("car_aggregates", ["make", "model"]), ("listing_pages", ["make", "model"])):
            for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*cols).distinct().collect():
                names.update(v for v in r if v is not None)
    df = spark.createDataFrame([(n,) for n in sorted(names)], "name string")
    got = {r["name"]: r["s"] for r in df.select("name", prices.slug("name").alias("s")).collect()}
    assert got == {n: re.sub(r"\W+", "", n).lower() for n in names}
