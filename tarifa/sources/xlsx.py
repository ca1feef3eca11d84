"""XLSX files as suppliers send them, decoded into scanned workbook rows.

A first pass over the files finds each workbook's sheets and sends them on, still packed, so that
the sheets of one large file spread over tasks. A second pass reads every sheet as a stream. The
result has the form of ``sheet_rows`` and can take its place in any job.
"""

from __future__ import annotations

import io
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from xml.etree.ElementTree import Element, ParseError, XMLPullParser, fromstring

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifa.functions.cells import CELL_SCHEMA
from tarifa.operators.sections import pad_cells
from tarifa.session import materialize

#: Built-in number formats that show a day.
DATE_FORMATS = {14, 15, 16, 17, 22, 27, 28, 29, 30, 31, 36, 50, 51, 52, 53, 54, 57, 58}
#: Parts of a number format that are no date or time letters: quoted and escaped text, padding, colours and locales.
LITERAL = re.compile(r'"[^"]*"|\\.|[_*].|\[(?!h+\]|m+\]|s+\])[^\]]*\]|general', re.IGNORECASE)
#: Bytes of a packed sheet that are unpacked at once, and rows that are sent on together.
STEP, ROWS = 1 << 16, 2_000
DAMAGED = (zipfile.BadZipFile, zlib.error, ParseError, KeyError, IndexError, ValueError, EOFError, RuntimeError, NotImplementedError, struct.error)
SHEETS = "file_id string, sheet_idx int, sheet_name string, packed binary, checksum long, strings binary, dates array<int>, from_1904 boolean, error string"
DECODED = f"file_id string, sheet_idx int, sheet_name string, row_idx long, cells array<{CELL_SCHEMA}>, error string"
CELLS = pa.list_(pa.struct([("kind", pa.string()), ("text", pa.string()), ("num", pa.float64())]))


def local(name: str) -> str:
    """An element's or attribute's name without its namespace."""
    return name.rpartition("}")[2]


def children(element: Element, name: str) -> list[Element]:
    return [e for e in element.iter() if local(e.tag) == name]


def attribute(element: Element, name: str) -> str | None:
    return next((v for k, v in element.attrib.items() if local(k) == name), None)


def related(archive: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """The parts that a part refers to: (kind, path) by reference."""
    folder, name = posixpath.split(part)
    path = posixpath.join(folder, "_rels", f"{name}.rels")
    if path not in archive.namelist():
        return {}
    target = lambda e: posixpath.normpath(posixpath.join("/", folder, e.get("Target", ""))).lstrip("/")
    return {e.get("Id"): (e.get("Type", "").rpartition("/")[2], target(e)) for e in children(fromstring(archive.read(path)), "Relationship")}


def shows_day(number_format: str) -> bool:
    letters = LITERAL.sub("", number_format).lower()
    return "d" in letters or "y" in letters or ("m" in letters and not re.search("[hs]", letters))


def date_styles(styles: bytes | None) -> list[int]:
    """The cell styles whose number format shows a day."""
    if styles is None:
        return []
    root = fromstring(styles)
    own = {int(e.get("numFmtId")): shows_day(e.get("formatCode", "")) for e in children(root, "numFmt")}
    used = [int(x.get("numFmtId", 0)) for xfs in children(root, "cellXfs") for x in xfs]
    return [k for k, number in enumerate(used) if own.get(number, number in DATE_FORMATS)]


def packed(content: bytes, archive: zipfile.ZipFile, name: str) -> bytes:
    """A part of the archive as a raw deflate stream."""
    info = archive.getinfo(name)
    if info.flag_bits & 1:
        raise RuntimeError("encrypted")
    if info.compress_type != zipfile.ZIP_DEFLATED:
        deflate = zlib.compressobj(wbits=-15)
        return deflate.compress(archive.read(name)) + deflate.flush()
    before = struct.unpack_from("<HH", content, info.header_offset + 26)
    start = info.header_offset + 30 + sum(before)
    return content[start : start + info.compress_size]


def worksheets(content: bytes) -> Iterator[tuple]:
    """(position, name, packed sheet, checksum, packed shared strings, date styles, from 1904) per worksheet."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    book = next((path for kind, path in related(archive, "").values() if kind == "officeDocument"), "xl/workbook.xml")
    root, parts = fromstring(archive.read(book)), related(archive, book)
    path = lambda kind: next((p for k, p in parts.values() if k == kind and p in archive.namelist()), None)
    strings = packed(content, archive, path("sharedStrings")) if path("sharedStrings") else None
    dates = date_styles(archive.read(path("styles")) if path("styles") else None)
    from_1904 = any(attribute(e, "date1904") in ("1", "true") for e in children(root, "workbookPr"))
    for position, sheet in enumerate(children(root, "sheet")):
        kind, part = parts[attribute(sheet, "id")]
        if kind == "worksheet":
            yield position, sheet.get("name"), packed(content, archive, part), archive.getinfo(part).CRC, strings, dates, from_1904


def elements(data: bytes, name: str, holder: str, checksum: int | None = None) -> Iterator[Element]:
    """The elements called ``name`` of a packed part, each gone from memory after its turn."""
    stream, parser, parent, seen = zlib.decompressobj(-15), XMLPullParser(["start", "end"]), None, 0
    while not stream.eof:
        if not (piece := stream.decompress(data, STEP * 16)) and not stream.eof:
            raise EOFError("cut off")
        data, seen = stream.unconsumed_tail, zlib.crc32(piece, seen)
        parser.feed(piece)
        for event, element in parser.read_events():
            if event == "start":
                parent = element if local(element.tag) == holder else parent
            elif local(element.tag) == name:
                yield element
                if parent is not None:
                    parent.clear()
    parser.close()
    if checksum is not None and seen != checksum:
        raise zipfile.BadZipFile("wrong checksum")


def joined_text(element: Element) -> str:
    """The text of all runs, without phonetic hints."""
    if local(element.tag) == "t":
        return element.text or ""
    return "".join(joined_text(e) for e in element if local(e.tag) != "rPh")


def day(serial: float, from_1904: bool) -> str | None:
    """The date of a day number; the older system counts a 29 February 1900 that never was."""
    first = date(1904, 1, 1) if from_1904 else date(1899, 12, 30 if serial >= 60 else 31)
    try:
        return (first + timedelta(days=int(serial // 1))).isoformat() if serial >= 0 else None
    except OverflowError:
        return None


def cell_value(cell: Element, strings: list[str], dates: set[int], from_1904: bool) -> tuple[str, str | None, float | None] | None:
    """(kind, text, num) of a cell, None if it has no value."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        text = "".join(joined_text(e) for e in cell if local(e.tag) == "is")
        return ("str", text, None) if text else None
    value = next((e.text for e in cell if local(e.tag) == "v"), None)
    if not value:
        return None
    if kind == "s":
        return ("str", strings[int(value)], None) if strings[int(value)] else None
    if kind in ("str", "e"):
        return "str", value, None
    if kind == "b":
        return "bool", None, float(value.strip() in ("1", "true"))
    if kind == "d":
        return "date", value.strip()[:10], None
    number = float(value)
    shown = day(number, from_1904) if int(cell.get("s", 0)) in dates else None
    return ("date", shown, None) if shown else ("num", None, number)


def column(reference: str) -> int:
    number = 0
    for letter in reference.upper():
        if not letter.isalpha():
            break
        number = number * 26 + ord(letter) - 64
    return number - 1


def sheet_rows(sheet: bytes, checksum: int, shared: bytes | None, dates: list[int], from_1904: bool) -> Iterator[tuple[int, list]]:
    """(row position, cells) of every row up to the last one with a value. A row or cell without
    a reference follows the one before it; a sheet without values is one row without cells."""
    strings = [joined_text(e) for e in elements(shared, "si", "sst")] if shared else []
    styles, at, sent = set(dates), -1, 0
    for row in elements(sheet, "row", "sheetData", checksum):
        at = int(row.get("r")) - 1 if row.get("r") else at + 1
        cells, place = [], -1
        for cell in row:
            if local(cell.tag) == "c":
                place = column(cell.get("r")) if cell.get("r") else place + 1
                if value := cell_value(cell, strings, styles, from_1904):
                    cells += [None] * (place + 1 - len(cells))
                    cells[place] = value
        if cells:
            yield from ((blank, []) for blank in range(sent, at))
            yield at, cells
            sent = at + 1
    if not sent:
        yield 0, []


def find_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The worksheets of (file_id, content) rows, or one row with the reason for a file that can't be read."""
    kinds = [pa.string(), pa.int32(), pa.string(), pa.binary(), pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.bool_(), pa.string()]
    names = [c.split()[0] for c in SHEETS.split(", ")]
    for batch in batches:
        for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            content, nothing = content.as_py(), [None] * 7
            try:
                if not content:
                    raise EOFError("sin contenido")
                if content.startswith(b"\xd0\xcf\x11\xe0"):
                    raise ValueError("cifrado o en un formato anterior")
                found = [(file, *sheet, None) for sheet in worksheets(content)]
            except DAMAGED as reason:
                found = [(file, *nothing, f"Archivo ilegible: {reason}")]
            for row in found:
                yield pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds)], names=names)


def decode_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of worksheets, and one row with the reason for a sheet that can't be read."""

    def rows(file, position, name, found: list[tuple[int | None, list]], error=None) -> pa.RecordBatch:
        n = len(found)
        cells = [[c and {"kind": c[0], "text": c[1], "num": c[2]} for c in own] for _, own in found]
        values = [([file] * n, pa.string()), ([position] * n, pa.int32()), ([name] * n, pa.string()), ([at for at, _ in found], pa.int64()), (cells, CELLS), ([error] * n, pa.string())]
        return pa.record_batch([pa.array(v, k) for v, k in values], names=["file_id", "sheet_idx", "sheet_name", "row_idx", "cells", "error"])

    for batch in batches:
        for k in range(len(batch)):
            file, position, name, *sheet, error = (c[k].as_py() for c in batch.columns)
            held: list[tuple[int | None, list]] = []
            try:
                for row in sheet_rows(*sheet) if error is None else ():
                    held.append(row)
                    if len(held) == ROWS:
                        yield rows(file, position, name, held)
                        held = []
            except DAMAGED as reason:
                error = f"Archivo ilegible: {reason}"
            yield rows(file, position, name, held if error is None else [(None, [])], error)


def store_workbooks(files: DataFrame, path: str, id: str = "workbook_id", content: str = "content") -> None:
    """Write ``sheet_rows.parquet`` and ``unreadable_files.parquet`` (file_id, error) to the folder ``path``.

    ``file_id`` is the text of ``id``. A file with any sheet that can't be read gives one
    row with the reason and no cells; empty, cut off and encrypted files are such files.
    """
    sheets = files.select(F.col(id).cast("string"), F.col(content)).mapInArrow(find_sheets, SHEETS)
    decoded = materialize(sheets.repartition("file_id", "sheet_idx").mapInArrow(decode_sheets, DECODED))
    unreadable = decoded.filter("error is not null").groupBy("file_id").agg(F.min("error").alias("error"))
    unreadable.write.parquet(f"{path}/unreadable_files.parquet")
    good = decoded.join(files.sparkSession.read.parquet(f"{path}/unreadable_files.parquet"), "file_id", "left_anti")
    widths = good.groupBy("file_id", "sheet_idx").agg(F.max(F.size("cells")).alias("width"))
    grid = good.join(widths, ["file_id", "sheet_idx"]).withColumn("cells", pad_cells(F.col("cells"), F.col("width")))
    grid.select("file_id", "sheet_idx", "sheet_name", "row_idx", "width", "cells").write.parquet(f"{path}/sheet_rows.parquet")
