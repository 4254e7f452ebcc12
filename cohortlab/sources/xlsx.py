"""Parse cell values from an Office Open XML workbook (ECMA-376). Runs on executors."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

LEGACY_SIGNATURE = b"\xd0\xcf\x11\xe0"

# Errors raised when extracting or parsing a truncated, encrypted or malformed archive.
ARCHIVE_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError)
CONTENT_ERRORS = (ElementTree.ParseError, LookupError, ValueError)

SheetRow = tuple[int, dict[int, str]]


class UnreadableWorkbookError(Exception):
    """Raised when a workbook can't be parsed. The message is the quarantine reason code."""


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream a part's elements that match ``tag`` without loading the full XML tree into memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag) and element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels = {}
    for rel in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = re.sub(
        r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _rich_text(element: ElementTree.Element) -> str:
    """Concatenate plain text and rich text runs, skipping phonetic hints."""
    if element.tag.endswith("}t"):
        return element.text or ""
    return "".join(
        _rich_text(child) for child in element if not child.tag.endswith("}rPh")
    )


def _cell_text(cell: ElementTree.Element, shared_strings: dict[int, str]) -> str:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return _unescape(_rich_text(cell))
    value = next((child.text for child in cell if child.tag.endswith("}v")), None) or ""
    return (
        shared_strings[int(value)] if cell_type == "s" and value else _unescape(value)
    )


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + int(letter, 36) - 9
    return number


def _parse_sheet_rows(
    archive: zipfile.ZipFile, part: str, shared_strings: dict[int, str]
) -> list[SheetRow]:
    rows: dict[int, dict[int, str]] = {}
    row_no = 0
    for row in _iter_elements(archive, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        for cell in row:
            column_no = _column_number(cell.get("r", "")) or column_no + 1
            if not (0 < row_no < 2**31 and 0 < column_no < 2**31):
                raise ValueError("cell address out of range")
            if text := _cell_text(cell, shared_strings).strip(" "):
                rows.setdefault(row_no, {})[column_no] = text
    return list(rows.items())


def read_sheets(content: bytes) -> list[tuple[str, list[SheetRow]]]:
    """Return ``(name, rows)`` for each sheet in tab order, where each row is ``(row_no, {column_no: text})``."""
    if not content:
        raise UnreadableWorkbookError("empty_file")
    if content.startswith(LEGACY_SIGNATURE):
        raise UnreadableWorkbookError("legacy_xls")
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            workbook = _read_relationships(archive, "")["officeDocument"]
            rels = _read_relationships(archive, workbook)
            string_items = (
                _iter_elements(archive, rels["sharedStrings"], "si")
                if "sharedStrings" in rels
                else ()
            )
            shared_strings = {
                index: _unescape(_rich_text(item))
                for index, item in enumerate(string_items)
            }
            sheets = []
            for sheet in _iter_elements(archive, workbook, "sheet"):
                attributes = {
                    name.rpartition("}")[2]: value for name, value in sheet.items()
                }
                sheets.append(
                    (
                        attributes["name"],
                        _parse_sheet_rows(
                            archive, rels[attributes["id"]], shared_strings
                        ),
                    )
                )
            return sheets
    except (*ARCHIVE_ERRORS, *CONTENT_ERRORS) as error:
        raise UnreadableWorkbookError("damaged_workbook") from error
