"""Rows of spreadsheet workbooks (``.xlsx``, ``.xlsm``), read from the bytes of whole files.

Each file is read as a stream in the task that holds it: one sheet is chosen and its rows leave row by
row, with every value as text in the forms that report cells are parsed from.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WORKBOOKS_SCHEMA = "workbook_id bigint, file_name string, content binary"

SHEET_ROWS_SCHEMA = (
    "workbook_id bigint, file_name string, sheet_name string, excel_row bigint, cells map<int, string>, problem string")
SHEET_ROWS_ARROW = pa.schema([
    ("workbook_id", pa.int64()), ("file_name", pa.string()), ("sheet_name", pa.string()), ("excel_row", pa.int64()),
    ("cells", pa.map_(pa.int32(), pa.string())), ("problem", pa.string())])

#: Sheets that hold reports, best first.
REPORT_SHEETS = ("Table", "Query1")

ROWS_A_BATCH = 2_000

# What reading a damaged, encrypted or foreign file raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, LookupError, ValueError, EOFError,
              NotImplementedError, RuntimeError)

# Number formats without a code of their own that show a date or a time of day, and one that shows elapsed time.
DATE_FORMATS = {*range(14, 23), *range(27, 37), 45, 47, *range(50, 59)}
ELAPSED_FORMAT = 46

DAY_MS = 86_400_000


def format_kind(code: str) -> str:
    """``elapsed``, ``date`` or ``number``: what a number format shows."""
    signs = re.sub(r'"[^"]*"|[\\_*].', "", code).lower().split(";")[0]
    if re.search(r"\[(h+|m+|s+)\]", signs):
        return "elapsed"
    return "date" if re.search("[dmyhs]", re.sub(r"\[[^]]*\]", "", signs)) else "number"


def number_text(number: float) -> str:
    return str(int(number)) if number.is_integer() else repr(number)


def time_text(days: float, kind: str, from_1904: bool) -> str | None:
    """A date as ISO text, elapsed time and a time of day as hours; both to the millisecond."""
    if kind == "elapsed" or 0 <= days < 1:
        return number_text(round(days * DAY_MS) / 3_600_000)
    first = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 31 if days < 60 else 30)
    whole, part = divmod(days, 1)
    try:
        moment = first + dt.timedelta(days=whole, milliseconds=round(part * DAY_MS))
    except OverflowError:
        return None
    return moment.isoformat(" ", "microseconds") if days > 0 else None


def shown_text(element: ElementTree.Element) -> str:
    """The text of a shared or inline string, whose runs may be formatted apart."""
    return "".join(t.text or "" for path in ("{*}t", "{*}r/{*}t") for t in element.iterfind(path))


def column_index(reference: str) -> int:
    """The position of a cell from its reference; ``A1`` is 0."""
    index = 0
    for letter in reference.rstrip("0123456789"):
        index = index * 26 + ord(letter) - 64
    return index - 1


class Workbook:
    """The sheet with the reports of one workbook."""

    def __init__(self, content: bytes):
        self.parts = zipfile.ZipFile(io.BytesIO(content))
        main = next(path for kind, path in self.related("").values() if kind == "officeDocument")
        book, related = self.tree(main), self.related(main)
        settings = book.find("{*}workbookPr")
        self.from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        sheets: dict[str, str] = {}
        for sheet in book.iterfind("{*}sheets/{*}sheet"):
            link = next(value for name, value in sheet.items() if name.endswith("}id"))
            sheets.setdefault(sheet.get("name"), related[link][1])
        self.sheet_name = next((name for name in REPORT_SHEETS if name in sheets), None) or next(iter(sheets))
        self.sheet_path = sheets[self.sheet_name]
        by_kind = dict(related.values())
        self.strings = [shown_text(s) for s in self.tree(by_kind["sharedStrings"]).iterfind("{*}si")] if (
            "sharedStrings" in by_kind) else []
        self.kinds = self.style_kinds(self.tree(by_kind["styles"])) if "styles" in by_kind else []

    def tree(self, path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.parts.read(path))

    def related(self, part: str) -> dict[str, tuple[str, str]]:
        """The parts that ``part`` refers to: link id to kind and path."""
        folder, name = posixpath.split(part)
        links = self.tree(posixpath.join(folder, "_rels", f"{name}.rels"))
        return {link.get("Id"): (posixpath.basename(link.get("Type")),
                                 posixpath.normpath(posixpath.join("/", folder, link.get("Target"))).lstrip("/"))
                for link in links}

    @staticmethod
    def style_kinds(styles: ElementTree.Element) -> list[str]:
        """What each cell style shows."""
        kinds = dict.fromkeys(DATE_FORMATS, "date") | {ELAPSED_FORMAT: "elapsed"} | {
            int(f.get("numFmtId")): format_kind(f.get("formatCode")) for f in styles.iterfind("{*}numFmts/{*}numFmt")}
        return [kinds.get(int(style.get("numFmtId", 0)), "number") for style in styles.iterfind("{*}cellXfs/{*}xf")]

    def cell_text(self, cell: ElementTree.Element) -> str | None:
        """The stored value of a cell; none for errors and empty text."""
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            inline = cell.find("{*}is")
            return None if inline is None else shown_text(inline) or None
        value = cell.findtext("{*}v")
        if not value or kind == "e":
            return None
        if kind == "s":
            return self.strings[int(value)] or None
        if kind == "d":
            return dt.datetime.fromisoformat(value).replace(tzinfo=None).isoformat(" ", "microseconds")
        if kind != "n":
            return value
        style = int(cell.get("s", 0))
        shows = self.kinds[style] if style < len(self.kinds) else "number"
        number = float(value)
        return number_text(number) if shows == "number" else time_text(number, shows, self.from_1904)

    def rows(self) -> Iterator[tuple[int, dict[int, str]]]:
        """The first row, then each row below it that has a value, numbered without gaps."""
        place, number, body = 0, 1, None
        with self.parts.open(self.sheet_path) as stream:
            for event, element in ElementTree.iterparse(stream, ("start", "end")):
                name = element.tag.rpartition("}")[2]
                if name == "sheetData" and event == "start":
                    body = element
                if name != "row" or event == "start":
                    continue
                place, column, cells = int(element.get("r", place + 1)), -1, {}
                for cell in element.iterfind("{*}c"):
                    column = column_index(cell.get("r")) if cell.get("r") else column + 1
                    text = self.cell_text(cell)
                    if text is not None:
                        cells[column] = text
                body.clear()
                if place == 1:
                    yield 1, cells
                elif cells:
                    number += 1
                    yield number, cells


def workbook_rows(workbook_id: int, file_name: str, content: bytes | None) -> Iterator[tuple]:
    """Rows as in ``sheet_rows`` of one workbook."""
    sheet, content = None, content or b""
    try:
        book = Workbook(content)
        sheet = book.sheet_name
        for number, cells in book.rows():
            yield workbook_id, file_name, sheet, number, list(cells.items()), None
    except (*UNREADABLE, StopIteration) as error:
        reason = "unreadable_workbook" if content[:2] == b"PK" else "not_a_workbook"
        yield workbook_id, file_name, sheet, None, None, f"{reason}: {type(error).__name__}"
    else:
        yield workbook_id, file_name, sheet, 0, None, None


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(columns, SHEET_ROWS_ARROW)], schema=SHEET_ROWS_ARROW)

    rows = []
    for batch in batches:
        for workbook in zip(*(batch.column(name) for name in ("workbook_id", "file_name", "content"))):
            for row in workbook_rows(*(value.as_py() for value in workbook)):
                rows.append(row)
                if len(rows) == ROWS_A_BATCH:
                    yield batch_of(rows)
                    rows = []
    if rows:
        yield batch_of(rows)


def sheet_rows(workbooks: DataFrame) -> DataFrame:
    """Rows of the report sheet of every workbook: ``excel_row`` 1 has the headers, cells go by position.

    A workbook that was read to its end has one more row, numbered 0, without cells. One that could not
    be read has a row with ``problem`` instead, perhaps after some of its rows.
    """
    return workbooks.select("workbook_id", "file_name", "content").mapInArrow(_decode, SHEET_ROWS_SCHEMA)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WORKBOOKS_SCHEMA).parquet(f"{path}/workbooks.parquet")
