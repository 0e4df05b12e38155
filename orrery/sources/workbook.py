"""Reading the first sheet of Excel workbooks (``.xlsx``) in a folder.

A workbook is a zip archive of XML parts. Spark reads each file whole with
the ``binaryFile`` source and ``mapInPandas`` decodes it on the executors
with ``zipfile`` and ``xml.etree``, so one workbook is one task and a folder
of workbooks reads in parallel. Shared strings, inline strings, numbers and
skipped cells are handled; only the first sheet of each workbook is read.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.text import strip_unicode

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
REGION_SHEET_REQUIRED = ("region_name", "country", "continent")

_CELLS_SCHEMA = "source_file string, row_no bigint, col_no int, value string"


class MissingSheetColumnsError(ValueError):
    """Raised when a workbook's header row lacks required columns."""


def _column_number(ref: str) -> int:
    """``'C7'`` -> 3."""
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    first = book.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def sheet_cells(name: str, content: bytes) -> list[tuple[str, int, int, str]]:
    """Every non-empty cell of the first sheet as (file, row, column, text)."""
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = _shared_strings(zf)
        sheet = ElementTree.fromstring(zf.read(_first_sheet_path(zf)))
        for row in sheet.iter(f"{{{_NS['m']}}}row"):
            row_no = int(row.get("r"))
            for cell in row.findall("m:c", _NS):
                kind = cell.get("t")
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
                else:
                    v = cell.find("m:v", _NS)
                    if v is None or v.text is None:
                        continue
                    text = strings[int(v.text)] if kind == "s" else v.text
                out.append((name, row_no, _column_number(cell.get("r")), text))
    return out


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            rows.extend(sheet_cells(posixpath.basename(path), bytes(content)))
        yield pd.DataFrame(rows, columns=["source_file", "row_no", "col_no", "value"])


def read_sheet_cells(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """The non-empty cells of the first sheet of every workbook under ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    return files.mapInPandas(_decode, _CELLS_SCHEMA)


def read_region_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Region rows from the first sheet of each workbook, header in row 1.

    A header ``region`` counts as ``region_name`` unless that header exists.
    Fails, naming every missing column, when a workbook's header lacks one.
    """
    cells = read_sheet_cells(spark, path).persist()
    headers = cells.where(F.col("row_no") == 1).select(
        "source_file", "col_no", F.lower(strip_unicode(F.col("value"))).alias("header"))
    header = F.when(F.col("row_no") == 1, F.lower(strip_unicode(F.col("value"))))
    per_file = cells.groupBy("source_file").agg(F.collect_set(header).alias("names")).collect()
    problems = []
    for r in per_file:
        names = set(r["names"])
        if "region_name" not in names and "region" in names:
            names.add("region_name")
        missing = [c for c in REGION_SHEET_REQUIRED if c not in names]
        if missing:
            problems.append(f"{r['source_file']}: {', '.join(missing)}")
    if problems:
        cells.unpersist()
        raise MissingSheetColumnsError("region workbook lacks required columns: " + "; ".join(problems))
    has_name = headers.groupBy("source_file").agg(
        F.max((F.col("header") == "region_name").cast("int")).alias("_has_name"))
    named = headers.join(has_name, "source_file").select(
        "source_file", "col_no",
        F.when((F.col("header") == "region") & (F.col("_has_name") == 0), F.lit("region_name"))
        .otherwise(F.col("header")).alias("header"))
    data = cells.where(F.col("row_no") > 1).join(
        named.where(F.col("header").isin(*REGION_SHEET_REQUIRED)), ["source_file", "col_no"])
    wide = data.groupBy("source_file", "row_no").pivot("header", list(REGION_SHEET_REQUIRED)).agg(F.first("value"))
    return wide.select(
        strip_unicode(F.col("region_name")).alias("region_name"), "country", "continent", "source_file", "row_no")
