"""Placemarks of zipped KML layers (KMZ).

Archives are read as a binary file listing (``path, content, ...``), either
with ``spark.read.format("binaryFile")`` or from a table of landed files.
Each archive is opened and parsed inside the executors with the standard
``zipfile`` and ``xml.etree`` modules in ``mapInPandas``: one archive is one
unit of work, so parallelism follows the number of archives.
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLACEMARK = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("elements", T.MapType(T.StringType(), T.StringType())),
])


# What zipfile, zlib and the XML parser raise for damaged, encrypted or malformed data.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, OSError, EOFError, ValueError, LookupError,
              RuntimeError, struct.error)


def _local(tag) -> str:
    if not isinstance(tag, str):
        return ""
    return tag.rsplit("}", 1)[-1]


def _own_text(el) -> str:
    # Character data directly inside the element after its last child.
    text = el[-1].tail if len(el) else el.text
    return (text or "").strip()


def parse_kml(data: bytes, first_pos: int = 0) -> list[tuple[int, str | None, dict]]:
    """``(pos, name, elements)`` for every Placemark of one KML document.

    ``name`` is the stripped text of the placemark's ``name`` child (None
    when absent).  ``elements`` maps the local tag name of every other
    descendant to its own stripped text; repeated tags are concatenated in
    document order.
    """
    root = ET.fromstring(data)
    out = []
    pos = first_pos
    for pm in root.iter():
        if _local(pm.tag) != "Placemark":
            continue
        name_el = next((c for c in pm if _local(c.tag) == "name"), None)
        name = None if name_el is None else "".join(name_el.itertext()).strip()
        elements: dict[str, str] = {}
        for el in pm.iter():
            if el is pm or el is name_el or not isinstance(el.tag, str):
                continue
            tag = _local(el.tag)
            elements[tag] = elements.get(tag, "") + _own_text(el)
        out.append((pos, name, elements))
        pos += 1
    return out


def parse_archive(content: bytes, member_suffix: str = ".kml") -> list[tuple[int, str | None, dict]]:
    """Placemarks of every ``*.kml`` member of a zip archive, members in
    archive order, numbered across the archive.  An archive that does not
    open gives no placemarks; neither does a member that is damaged,
    encrypted or not well-formed, while the others keep theirs."""
    rows = []
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except UNREADABLE:
        return rows
    with archive:
        for info in archive.infolist():
            if info.filename.endswith(member_suffix):
                try:
                    rows += parse_kml(archive.read(info), len(rows))
                except UNREADABLE:
                    continue
    return rows


def _parse_batches(batches):
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = [] if content is None else parse_archive(bytes(content))
            if rows:
                pos, names, elements = zip(*rows)
                yield pd.DataFrame({"path": pd.Series([path] * len(rows), dtype=object),
                                    "pos": pd.Series(pos, dtype="int32"),
                                    "name": pd.Series(names, dtype=object),
                                    "elements": pd.Series(elements, dtype=object)})


def placemarks_from_archives(archives: DataFrame) -> DataFrame:
    """``path, pos, name, elements`` for every placemark of every archive in
    a binary file listing."""
    return archives.select("path", "content").mapInPandas(_parse_batches, PLACEMARK)


def read_placemarks(spark: SparkSession, location: str, glob: str = "*.kmz") -> DataFrame:
    """Placemarks of the zipped KML layers under ``location``."""
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
                .option("recursiveFileLookup", "true").load(location))
    return placemarks_from_archives(archives)
