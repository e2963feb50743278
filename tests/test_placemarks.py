"""Placemark parsing and tabulation on archives built in the test."""

from __future__ import annotations

import csv
import glob
import io
import zipfile

from urbanpulse.plans.placemarks import export_placemarks_csv, tabulate_placemarks
from urbanpulse.sources.placemarks import PLACEMARK, parse_archive, placemarks_from_archives

KML = """<?xml version="1.0" encoding="UTF-8"?>
<kml xmlns="http://www.opengis.net/kml/2.2"><Document>
  <Placemark><name>A</name><LookAt><longitude>1</longitude></LookAt><Point><coordinates>1,2,0</coordinates></Point></Placemark>
  <Placemark><name>B</name><LineString><coordinates>1,2,0 3,4,0</coordinates></LineString></Placemark>
  <Placemark><name>C</name><Point><coordinates>5,6,0</coordinates></Point></Placemark>
  <Placemark><name>  Ç dup\t</name><MultiGeometry><Point><coordinates> 7,8,0 </coordinates></Point><Point><coordinates>9,9,0</coordinates></Point></MultiGeometry></Placemark>
  <Placemark><styleUrl>#s1</styleUrl><Polygon><coordinates>0,0,0</coordinates></Polygon></Placemark>
  <Placemark><name>Ç dup</name><description>later copy</description></Placemark>
</Document></kml>"""


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def _archives(spark):
    good = _zip([("doc.kml", KML.encode("utf-8")), ("icon.png", b"\x89PNG")])
    two = _zip([("a.kml", KML.encode("utf-8")), ("b.kml", KML.encode("utf-8"))])
    broken = good[: len(good) // 2]  # made up for the test: an archive cut short
    return spark.createDataFrame([("good.kmz", bytearray(good)), ("two.kmz", bytearray(two)),
                                  ("broken.kmz", bytearray(broken))], "path string, content binary")


def test_parse_names_elements_and_positions(spark):
    rows = {(r.path, r.pos): r for r in placemarks_from_archives(_archives(spark)).collect()}
    assert not [k for k in rows if k[0] == "broken.kmz"]
    assert len([k for k in rows if k[0] == "two.kmz"]) == 12
    a = rows[("good.kmz", 0)]
    assert a.name == "A" and a.elements["LookAt"] == "" and a.elements["longitude"] == "1"
    assert rows[("good.kmz", 3)].name == "Ç dup"
    assert rows[("good.kmz", 3)].elements["coordinates"] == "7,8,09,9,0"
    assert rows[("good.kmz", 4)].name is None
    assert rows[("two.kmz", 6)].name == "A"


def test_tabulation_order_kinds_and_latest_name(spark, scratch):
    tab = tabulate_placemarks(placemarks_from_archives(_archives(spark)))
    got = [(r.position, r.path, r.pos, r.name, r.kind) for r in tab.orderBy("position").collect()]
    assert [g[0] for g in got] == list(range(1, len(got) + 1))
    good = [(p, n, k) for _, path, p, n, k in got if path == "good.kmz"]
    assert good == [(0, "A", "point"), (1, "B", "line"), (2, "C", "shape"), (5, "Ç dup", "shape"),
                    (4, None, "shape")]
    kinds = [k for *_, k in got]
    assert kinds == sorted(kinds, key=["point", "line", "shape"].index)
    export_placemarks_csv(tab, f"{scratch}/csv")
    files = glob.glob(f"{scratch}/csv/*.csv")
    assert len(files) == 1
    rows = list(csv.reader(open(files[0], encoding="utf-8")))
    assert rows[0] == ["Name", "Coordinates"] and rows[1] == ["A", "1,2,0"]
    assert len(rows) == len(got) + 1


def test_schema(spark):
    assert placemarks_from_archives(_archives(spark)).schema == PLACEMARK


def test_damaged_members_cost_only_themselves():
    """Made up for the test: one member with flipped bytes and one that is not well-formed, between good ones."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in [("a.kml", KML), ("damaged.kml", KML + " " * 7), ("cut.kml", KML[:300]), ("b.kml", KML)]:
            zf.writestr(name, data)
        start = zf.getinfo("damaged.kml").header_offset + 30 + len("damaged.kml")
    data = bytearray(buf.getvalue())
    data[start:start + 40] = b"\xff" * 40
    rows = parse_archive(bytes(data))
    assert [pos for pos, *_ in rows] == list(range(12))
    assert [name for _, name, _ in rows[:6]] == [name for _, name, _ in rows[6:]]
