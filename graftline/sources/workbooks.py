"""Read Excel workbooks (``.xlsx``). Each sheet is converted to a CSV site file so that the same loaders apply."""

import csv
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from graftline.sources.folders import read_folder

# Built-in date format IDs and the epochs for serial date values (ECMA-376).
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}
_EPOCH = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)

_SHEET_SCHEMA = pa.schema(
    {"file_name": pa.string(), "csv_text": pa.string(), "error": pa.string()}
)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sheets of all workbooks in a folder, recursively. See :func:`convert_sheets_to_csv`."""
    return convert_sheets_to_csv(read_folder(spark, folder, ".xlsx", recursive=True))


def convert_sheets_to_csv(workbooks_df: DataFrame) -> DataFrame:
    """Return one row per sheet, with ``file_name`` set to ``<workbook>#<sheet>`` and its cells in ``csv_text``.

    Dates are converted to ISO strings and formulas to their cached values. A corrupt workbook produces a single row
    with a null ``csv_text`` and an ``error``, which the loaders quarantine.
    """

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(
                batch["file_name"].to_pylist(), batch["content"]
            ):
                try:
                    sheets = _Workbook(content.as_py()).sheets()
                    rows = [
                        {"file_name": f"{file_name}#{sheet}", "csv_text": text}
                        for sheet, text in sheets
                    ]
                except Exception as error:
                    rows = [
                        {
                            "file_name": file_name,
                            "error": f"{type(error).__name__}: {error}",
                        }
                    ]
                yield pa.RecordBatch.from_pylist(rows, _SHEET_SCHEMA)

    return workbooks_df.select("file_name", "content").mapInArrow(
        convert_batches, from_arrow_schema(_SHEET_SCHEMA)
    )


class _Workbook:
    def __init__(self, content: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        self.strings = [
            _text(item) for item in self._elements("xl/sharedStrings.xml", "si")
        ]
        uses_1904_epoch = any(
            p.get("date1904") in ("1", "true")
            for p in self._elements("xl/workbook.xml", "workbookPr")
        )
        self.epoch = _EPOCH_1904 if uses_1904_epoch else _EPOCH
        custom_formats = self._elements("xl/styles.xml", "numFmt")
        date_format_ids = _DATE_FORMAT_IDS | {
            f.get("numFmtId")
            for f in custom_formats
            if _is_date_format(f.get("formatCode"))
        }
        styles = (
            style
            for group in self._elements("xl/styles.xml", "cellXfs")
            for style in group
        )
        self.date_styles = {
            str(index)
            for index, style in enumerate(styles)
            if style.get("numFmtId") in date_format_ids
        }

    def sheets(self) -> Iterator[tuple[str, str]]:
        parts = {
            r.get("Id"): r.get("Target")
            for r in self._elements("xl/_rels/workbook.xml.rels", "Relationship")
        }
        for sheet in self._elements("xl/workbook.xml", "sheet"):
            (part,) = (
                parts[value]
                for attribute, value in sheet.items()
                if attribute.endswith("}id")
            )
            rows = map(
                self._cells,
                self._elements(posixpath.join("xl", part).lstrip("/"), "row"),
            )
            buffer = io.StringIO()
            csv.writer(buffer).writerows(filter(None, rows))
            yield sheet.get("name"), buffer.getvalue()

    def _elements(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        """Incrementally parse an XML part and yield its ``tag`` elements. Yield nothing if the part is missing."""
        if part in self.archive.namelist():
            for _, element in ElementTree.iterparse(self.archive.open(part)):
                if element.tag.endswith("}" + tag):
                    yield element
                    element.clear()

    def _cells(self, row: ElementTree.Element) -> list[str]:
        """Return a row's values up to its last non-empty cell. Rows are sparse, so positions come from cell references."""
        values, col_index = {}, 0
        for cell in row.iterfind("{*}c"):
            letters = cell.get("r", "").rstrip("0123456789")
            col_index = (
                sum(
                    (ord(letter) - 64) * 26**power
                    for power, letter in enumerate(reversed(letters))
                )
                or col_index + 1
            )
            if value := self._value(cell):
                values[col_index] = value
        return [
            values.get(col_index, "")
            for col_index in range(1, max(values, default=0) + 1)
        ]

    def _value(self, cell: ElementTree.Element) -> str:
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v", "")
        if cell_type == "inlineStr":
            return "".join(map(_text, cell.iterfind("{*}is")))
        if cell_type == "s" and value:
            return self.strings[int(value)]
        if cell_type == "n" and value and cell.get("s") in self.date_styles:
            return str(self.epoch + timedelta(seconds=round(float(value) * 86400)))
        return "" if cell_type == "e" else value


def _text(item: ElementTree.Element) -> str:
    raw_text = "".join(
        node.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for node in item.iterfind(path)
    )
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), raw_text)


def _is_date_format(format_code: str) -> bool:
    return bool(
        re.search(
            "[dy]", re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", format_code), re.IGNORECASE
        )
    )
