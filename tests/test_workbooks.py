"""Workbooks written part by part for the tests, then decoded and validated."""

import io
import zipfile

import pytest

from noonguard.plans import workbooks
from noonguard.sources.workbooks import WORKBOOKS_SCHEMA, format_kind, time_text, workbook_rows

from made_up_archive import write_archive

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
STYLES = """<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/><numFmt numFmtId="165" formatCode="[h]:mm"/>
<numFmt numFmtId="166" formatCode="0.0&quot; MT/day&quot;"/></numFmts>
<cellXfs><xf/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/></cellXfs>"""


def workbook(sheets, strings="", settings=""):
    """The bytes of a workbook; ``sheets`` maps names to the XML of their rows."""
    parts = {
        "_rels/.rels": f'<Relationships><Relationship Id="a" Type="{LINKS}/officeDocument" Target="xl/book.xml"/></Relationships>',
        "xl/styles.xml": f"<styleSheet {MAIN}>{STYLES}</styleSheet>",
        "xl/strings.xml": f"<sst {MAIN}>{strings}</sst>",
        "xl/book.xml": f'<workbook {MAIN} xmlns:r="{LINKS}"><workbookPr {settings}/><sheets>' + "".join(
            f'<sheet name="{name}" r:id="s{i}"/>' for i, name in enumerate(sheets)) + "</sheets></workbook>",
        "xl/_rels/book.xml.rels": f'<Relationships><Relationship Id="x" Type="{LINKS}/styles" Target="styles.xml"/>'
        f'<Relationship Id="y" Type="{LINKS}/sharedStrings" Target="/xl/strings.xml"/>' + "".join(
            f'<Relationship Id="s{i}" Type="{LINKS}/worksheet" Target="sheets/{9 - i}.xml"/>' for i in range(len(sheets)))
        + "</Relationships>",
    } | {f"xl/sheets/{9 - i}.xml": f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>"
         for i, rows in enumerate(sheets.values())}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as file:
        for name, text in parts.items():
            file.writestr(name, text)
    return out.getvalue()


def text(value):
    return f'<c t="inlineStr"><is><t>{value}</t></is></c>'


@pytest.mark.parametrize("code, kind", [
    ("General", "number"), ("0.00E+00", "number"), ('0.0" days"', "number"), ("[Red]0.0", "number"), ("mm/dd/yyyy", "date"),
    ("[$-409]h:mm AM/PM", "date"), ("[hh]:mm:ss", "elapsed"), (r"0\d", "number")])
def test_number_formats(code, kind):
    assert format_kind(code) == kind


def test_dates_follow_the_epoch():
    assert time_text(45418.572916666664, "date", False) == "2024-05-06 13:45:00.000000"
    assert time_text(45418.572916666664 - 1462, "date", True) == "2024-05-06 13:45:00.000000"
    assert time_text(59, "date", False) == "1900-02-28 00:00:00.000000"
    assert time_text(61, "date", False) == "1900-03-01 00:00:00.000000"
    assert time_text(1.0625, "elapsed", False) == "25.5" and time_text(0.25, "date", False) == "6"
    assert time_text(-3, "date", False) is None and time_text(1e12, "date", False) is None


def test_cells_of_every_kind():
    rows = (
        f'<row r="1">{text("A")}<c r="C1" t="s"><v>0</v></c></row><row r="2"/><row r="5">{text("")}<c t="e"><v>#N/A</v></c></row>'
        '<row r="7"><c r="B7" t="b"><v>1</v></c><c><f>1+1</f><v>2.0000000000000001</v></c><c t="str"><v> x</v></c>'
        '<c r="AA7" s="2"><v>1.5</v></c><c s="3"><v>7.25</v></c></row>')
    content = workbook({"Summary": "", "Query1": rows, "table": ""}, "<si><r><t>Ship</t></r><r><t> Name</t></r><rPh><t>no</t></rPh></si>")
    assert list(workbook_rows(5, "f", content)) == [
        (5, "f", "Query1", 1, [(0, "A"), (2, "Ship Name")], None),
        (5, "f", "Query1", 2, [(1, "1"), (2, "2"), (3, " x"), (26, "36"), (27, "7.25")], None),
        (5, "f", "Query1", 0, None, None)]


def test_workbooks_are_validated_each_on_its_own(spark, tmp_path):
    write_archive(spark, tmp_path)
    header = f'<row r="1">{text("Ship Name")}{text("MGO")}{text("MGO")}{text("Other")}</row>'
    low = f'{header}<row r="3">{text("Alba")}<c><v>49</v></c><c><v>60</v></c></row><row r="4"><c r="D4"><v>1</v></c></row>'
    good = workbook({"Summary": header, "Table": low})
    broken = workbook({"Table": low.replace("<row r=\"4\">", "<row r=\"4\"><c><v>many</v></c>")})
    landed = [(1, "a.xlsx", good), (2, "a.xlsx", good), (3, "b.xlsx", b"<html>"), (4, "c.xlsx", good[:-30]),
              (5, "d.xlsx", workbook({"Table": header})), (6, "e.xlsx", broken), (7, "f.xlsx", b"")]
    spark.createDataFrame(landed, WORKBOOKS_SCHEMA).write.parquet(f"{tmp_path}/workbooks.parquet")
    found = {(r.workbook_id, r.file_name, r.sheet_name, r.excel_row, r.ship_name, r.rule_id, r.value)
             for r in workbooks.validate_workbooks(spark, str(tmp_path)).collect()}
    assert found == {(i, "a.xlsx", "Table", row, ship, rule, value) for i in (1, 2) for row, ship, rule, value in (
        (2, "Alba", "R02", ""), (2, "Alba", "R18", "49"), (3, "", "R02", ""))}
    cells = {(r.workbook_id, r.excel_row, r.position, r.header, r.value)
             for r in workbooks.ingest_workbooks(spark, str(tmp_path)).collect()}
    assert cells == {(i, *cell) for i in (1, 2) for cell in (
        (2, 0, "Ship Name", "Alba"), (2, 1, "MGO", "49"), (2, 2, None, "60"), (3, 3, "Other", "1"))}
    sheets = workbooks.landed_sheets(workbooks.read_workbooks(spark, str(tmp_path)), str(tmp_path / "again"))
    assert {(r.workbook_id, r.problem.split(":")[0]) for r in sheets.quarantine.collect()} == {
        (3, "not_a_workbook"), (4, "unreadable_workbook"), (6, "unreadable_workbook"), (7, "not_a_workbook")}
