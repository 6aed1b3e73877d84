"""Turning the sheets of an ``.xlsx`` workbook into CSV text. Runs in a task, on one workbook at a time."""

import csv
import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

from pyspark import cloudpickle

# Tasks get this module's code with them, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The built-in number formats that show a date (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}


class _Workbook:
    def __init__(self, data: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(data))
        self._texts = [
            _text(item) for item in self._elements("xl/sharedStrings.xml", "si")
        ]
        date_formats = _DATE_FORMAT_IDS | {
            custom.get("numFmtId")
            for custom in self._elements("xl/styles.xml", "numFmt")
            if re.search(
                "[dy]",
                re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", custom.get("formatCode").lower()),
            )
        }
        styles = (
            style
            for group in self._elements("xl/styles.xml", "cellXfs")
            for style in group
        )
        self._date_styles = {
            str(place)
            for place, style in enumerate(styles)
            if style.get("numFmtId") in date_formats
        }
        settings = self._elements("xl/workbook.xml", "workbookPr")
        from_1904 = any(
            setting.get("date1904") in ("1", "true") for setting in settings
        )
        self._day_zero = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)

    def _elements(self, member: str, tag: str) -> Iterator[ElementTree.Element]:
        """The elements with a tag, each freed after use so that a large sheet is never held as a tree."""
        if member in self._archive.namelist():
            for _, element in ElementTree.iterparse(self._archive.open(member)):
                if element.tag.rpartition("}")[2] == tag:
                    yield element
                    element.clear()

    def sheets(self) -> Iterator[tuple[str, str]]:
        links = self._elements("xl/_rels/workbook.xml.rels", "Relationship")
        members = {
            link.get("Id"): posixpath.join("/xl", link.get("Target")).lstrip("/")
            for link in links
        }
        for sheet in self._elements("xl/workbook.xml", "sheet"):
            (link,) = (value for name, value in sheet.items() if name.endswith("}id"))
            text = io.StringIO()
            csv.writer(text).writerows(
                filter(None, map(self._fields, self._elements(members[link], "row")))
            )
            yield sheet.get("name"), text.getvalue()

    def _fields(self, row: ElementTree.Element) -> list[str]:
        """A row's values up to its last filled cell. Cells say where they stand, since empty ones are left out."""
        values, column = {}, 0
        for cell in row.iterfind("{*}c"):
            letters = reversed(cell.get("r", "").rstrip("0123456789"))
            column = (
                sum(
                    (ord(letter) - ord("A") + 1) * 26**place
                    for place, letter in enumerate(letters)
                )
                or column + 1
            )
            if value := self._value(cell):
                values[column] = value
        return [
            values.get(column, "") for column in range(1, max(values, default=0) + 1)
        ]

    def _value(self, cell: ElementTree.Element) -> str:
        kind = cell.get("t", "n")
        stored = cell.findtext("{*}v")
        if not stored:
            return "".join(map(_text, cell.iterfind("{*}is")))
        if kind == "s":
            return self._texts[int(stored)]
        if kind == "b":
            return str(stored == "1")
        if kind == "n" and cell.get("s") in self._date_styles:
            return str(
                self._day_zero + timedelta(seconds=round(float(stored) * 86400))
            ).removesuffix(" 00:00:00")
        return stored


def _text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for path in ("{*}t", "{*}r/{*}t") for run in item.iterfind(path)
    )


def sheets_as_csv(data: bytes) -> list[tuple[str, str]] | None:
    """Name and CSV text of every sheet that is not blank, or None if the bytes are not a sound workbook."""
    try:
        return [(name, text) for name, text in _Workbook(data).sheets() if text]
    except (
        zipfile.BadZipFile,
        zlib.error,
        ElementTree.ParseError,
        LookupError,
        ValueError,
        OverflowError,
    ):
        return None
