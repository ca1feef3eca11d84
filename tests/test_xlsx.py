"""XLSX files to typed cells. The workbooks are made up here, part by part."""

import io
import zipfile

import pytest

from tarifa.operators.workbook import WorkbookImport
from tarifa.sources import xlsx
from tarifa.sources.tables import CatalogTables

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"
STYLES = """<numFmts><numFmt numFmtId="170" formatCode="#,##0.00&quot; por día&quot;"/><numFmt numFmtId="171" formatCode="[$-C0A]dd\\-mmm"/>
<numFmt numFmtId="172" formatCode="[h]:mm"/></numFmts><cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/><xf numFmtId="172"/><xf numFmtId="9"/></cellXfs>"""
SHARED = """<si><t>Código</t></si><si><r><t xml:space="preserve">Pre</t></r><r><rPr><b/></rPr><t xml:space="preserve">cio </t></r><rPh><t>no</t></rPh></si><si><t/></si>"""


def workbook(sheets, shared=SHARED, styles=STYLES, book="", prefix="", packing=zipfile.ZIP_DEFLATED):
    """The bytes of a workbook from (name, attributes, rows) per sheet; part names run against the sheet order."""
    name = f"xmlns:{prefix[:-1]}" if prefix else "xmlns"
    parts = {"_rels/.rels": f'<Relationships xmlns="{PACKAGE}"><Relationship Id="a" Type="{LINKS}/officeDocument" Target="/xl/workbook.xml"/></Relationships>'}
    listed = links = ""
    for k, (title, more, rows) in enumerate(sheets):
        part = f"worksheets/sheet{len(sheets) - k}.xml"
        parts[f"xl/{part}"] = f'<{prefix}worksheet {name}="{MAIN}"><{prefix}sheetData>{rows}</{prefix}sheetData></{prefix}worksheet>'
        listed += f'<sheet name="{title}" sheetId="{k + 1}" {more} r:id="s{k}"/>'
        links += f'<Relationship Id="s{k}" Type="{LINKS}/worksheet" Target="{part}"/>'
    links += f'<Relationship Id="x" Type="{LINKS}/sharedStrings" Target="sharedStrings.xml"/><Relationship Id="y" Type="{LINKS}/styles" Target="styles.xml"/>'
    parts["xl/workbook.xml"] = f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}">{book}<sheets>{listed}</sheets></workbook>'
    parts["xl/_rels/workbook.xml.rels"] = f'<Relationships xmlns="{PACKAGE}">{links}</Relationships>'
    parts["xl/sharedStrings.xml"], parts["xl/styles.xml"] = f'<sst xmlns="{MAIN}">{shared}</sst>', f'<styleSheet xmlns="{MAIN}">{styles}</styleSheet>'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", packing) as archive:
        for path, content in parts.items():
            archive.writestr(path, content)
    return out.getvalue()


ROWS = """<row r="2"><c r="B2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c><c r="F2"><v/></c></row><row><c t="inlineStr"><is><t> a </t></is></c></row>
<row r="5"><c r="A5" s="1"><v>45000.75</v></c><c s="2"><v>12.5</v></c><c s="3"><v>59</v></c><c s="4"><v>1.5</v></c><c s="5"><v>0.21</v></c></row>
<row r="6"><c t="b"><v>1</v></c><c t="e"><v>#REF!</v></c><c t="str"><f>T(A1)</f><v>hecho</v></c><c><f>1+1</f><v>2</v></c><c t="d"><v>2026-03-04T10:00:00</v></c></row><row r="9"><c r="A9" s="1"/></row>"""
CELLS = {
    (1, 1): ("str", "Código", None), (1, 2): ("str", "Precio ", None), (2, 0): ("str", " a ", None),
    (4, 0): ("date", "2023-03-15", None), (4, 1): ("num", None, 12.5), (4, 2): ("date", "1900-02-28", None), (4, 3): ("num", None, 1.5), (4, 4): ("num", None, 0.21),
    (5, 0): ("bool", None, 1.0), (5, 1): ("str", "#REF!", None), (5, 2): ("str", "hecho", None), (5, 3): ("num", None, 2.0), (5, 4): ("date", "2026-03-04", None),
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    good = workbook([("Lista", "", ROWS), ("Oculta", 'state="hidden"', '<row><c><v>7</v></c></row>'), ("Vacía", "", "")])
    old = workbook([("Lista", "", '<row><c s="1"><v>1</v></c></row>')], book='<workbookPr date1904="1"/>', packing=zipfile.ZIP_STORED)
    prefixed = workbook([("Lista", "", '<x:row><x:c t="s"><x:v>0</x:v></x:c></x:row>')], prefix="x:")
    broken = workbook([("Buena", "", ROWS), ("Mala", "", "<row><c><v>1</v></row>")])
    flipped = bytearray(workbook([("Lista", "", ROWS)], packing=zipfile.ZIP_STORED))
    flipped[flipped.index(b"12.5")] = ord("9")
    missing = workbook([("Lista", "", '<row><c t="s"><v>99</v></c></row>')])
    files = [good, old, prefixed, None, b"", good[:900], b"\xd0\xcf\x11\xe0" + good, broken, b"PK nada", bytes(flipped), missing]
    path = str(tmp_path_factory.mktemp("xlsx"))
    xlsx.store_workbooks(spark.createDataFrame(list(enumerate(files)), "workbook_id long, content binary"), path)
    return path


def test_cells_are_typed(spark, stored):
    rows = {(r["file_id"], r["sheet_idx"], r["row_idx"]): r for r in CatalogTables(spark, stored).sheet_rows.collect()}
    assert {k[:2]: (r["sheet_name"], r["width"]) for k, r in rows.items()} == {
        ("0", 0): ("Lista", 5), ("0", 1): ("Oculta", 1), ("0", 2): ("Vacía", 0), ("1", 0): ("Lista", 1), ("2", 0): ("Lista", 1)}
    assert sorted(k[2] for k in rows if k[:2] == ("0", 0)) == [0, 1, 2, 3, 4, 5]
    assert all(len(r["cells"]) == r["width"] for r in rows.values())
    assert {(k[2], c): tuple(v) for k, r in rows.items() if k[:2] == ("0", 0) for c, v in enumerate(r["cells"]) if v} == CELLS
    assert tuple(rows["1", 0, 0]["cells"][0]) == ("date", "1904-01-02", None)
    assert tuple(rows["2", 0, 0]["cells"][0]) == ("str", "Código", None)


def test_unreadable_files_give_a_reason(spark, stored):
    errors = {r["file_id"]: r["error"] for r in spark.read.parquet(f"{stored}/unreadable_files.parquet").collect()}
    assert sorted(errors, key=int) == ["3", "4", "5", "6", "7", "8", "9", "10"]
    assert all(e.startswith("Archivo ilegible: ") for e in errors.values())


def test_imports_read_the_stored_rows(spark, tmp_path):
    header = '<row r="3">' + "".join(f'<c t="inlineStr"><is><t>{n}</t></is></c>' for n in ("Codigo", "Descripcion", "Precio")) + "</row>"
    body = "".join(f'<row><c><v>{k}</v></c><c t="inlineStr"><is><t>Martillo {k}</t></is></c><c><v>{k}.5</v></c></row>' for k in range(5000))
    files = spark.createDataFrame([(1, workbook([("Lista", "", header + body)]))], "workbook_id long, content binary")
    xlsx.store_workbooks(files, str(tmp_path))
    cells = WorkbookImport(CatalogTables(spark, str(tmp_path)).sheet_rows).imported_cells
    assert {r["name"]: r["count"] for r in cells.groupBy("name").count().collect()} == {"codigo": 5000, "descripcion": 5000, "precio": 5000}
