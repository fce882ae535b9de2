"""Site records with every fault that the clean site table mends, made up for the test."""

from __future__ import annotations

from siteplan.operators import site_cleaning

RECORD = "site_id string, store_type string, latitude double, longitude double, state string, city string"


def box(x, y):
    return f"POLYGON (({x} {y}, {x + 2} {y}, {x + 2} {y + 2}, {x} {y + 2}, {x} {y}))"


def test_clean_sites(spark):
    states = spark.createDataFrame([("01", "AA", box(-100, 30)), ("02", "BB", box(-98, 30))], "state_fips string, state_abbr string, geometry_wkt string")
    stores = [
        ("right", "Super", 31.0, -99.0, "AA", "a"),
        ("right", "Super", 31.0, -99.0, "AA", "a"),  # repeated
        ("other case", "SUPER ", 31.0, -97.0, "\tbb ", "a"),
        ("other case", "SUPER ", 31.0, -97.0, "\tbb ", "a"),
        ("exchanged", "super", -99.5, 30.5, "aa", "a"),
        ("both", " ", -99.5, 30.5, "AA", "a"),
        ("both", " ", 31.5, -98.5, "AA", "a"),
        ("both", " ", 31.5, -98.6, "AA", "b"),
        ("neighbour's", "Super", 31.0, -99.0, "BB", "a"),
        ("nowhere", None, None, -99.0, "AA", "a"),
        ("no state", "Kiosk", 31.0, -99.0, "ZZ", "a"),
        ("null state", "KIOSK", 31.0, -99.0, None, "a"),
    ]
    tables = {
        "store": spark.createDataFrame(stores, RECORD),
        "competitor": spark.createDataFrame([("right", "SUPER", 31.0, -97.5, "BB", "a")], RECORD),
    }
    records = site_cleaning.checked_records(tables, states)
    got = {(r.source, r.site_id): tuple(r)[2:] for r in site_cleaning.clean_sites(records).collect()}
    assert got == {
        ("store", "right"): ("Super", 31.0, -99.0, "01", "ok"),
        ("store", "other case"): ("Super", 31.0, -97.0, "02", "ok"),
        ("store", "exchanged"): ("Super", 30.5, -99.5, "01", "mended"),
        ("store", "both"): (None, 31.5, -98.6, "01", "ok"),
        ("store", "neighbour's"): ("Super", None, None, "02", "rejected"),
        ("store", "nowhere"): (None, None, None, "01", "rejected"),
        ("store", "no state"): ("KIOSK", None, None, None, "rejected"),
        ("store", "null state"): ("KIOSK", None, None, None, "rejected"),
        ("competitor", "right"): ("SUPER", 31.0, -97.5, "02", "ok"),
    }
    landed = {r.site_id: (r.landed_latitude, r.landed_longitude) for r in records.where("status = 'rejected'").collect()}
    assert landed["nowhere"] == (None, -99.0) and len(landed) == 4
    empty = {name: table.limit(0) for name, table in tables.items()}
    assert site_cleaning.clean_sites(site_cleaning.checked_records(empty, states)).isEmpty()
