"""A minimal .xlsx reader that streams the cell values of one sheet."""

import io
import posixpath
import struct
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

# Exceptions that can be raised when reading a corrupt, encrypted or non-xlsx file.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    struct.error,
    zlib.error,
)
_CHUNK_BYTES = 16_384


class Workbook:
    """An open workbook. ``sheets`` maps sheet names, in tab order, to their parts in the archive."""

    def __init__(self, content: bytes):
        self._archive = ZipFile(io.BytesIO(content))
        main_part = self._linked_parts("")["officeDocument"]
        parts = self._linked_parts(main_part)
        workbook = self._parse(main_part)
        self._namespace = workbook.tag.removesuffix("workbook")
        self.sheets = {}
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            self.sheets[attributes["name"]] = parts[attributes["id"]]
        if not self.sheets:
            raise ValueError("the archive holds no sheets")
        shared_strings = (
            self._parse(parts["sharedStrings"]) if "sharedStrings" in parts else ()
        )
        self._strings = [self._rich_text(item) for item in shared_strings]

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[str, str | None]]]:
        """Yield the row number and cell text, keyed by column letter, for each non-empty row."""
        cell_tag = self._namespace + "c"
        value_tag = self._namespace + "v"
        row_number = 0
        for row in self._row_elements(self.sheets[sheet]):
            row_number = int(row.get("r", row_number + 1))
            cell_values, column = {}, ""
            for cell in row.findall(cell_tag):
                column = cell.get("r", "").rstrip("0123456789") or _next_column(column)
                cell_values[column] = (
                    self._typed_text(cell)
                    if cell.get("t")
                    else cell.findtext(value_tag)
                )
            if any(cell_values.values()):
                yield row_number, cell_values

    def _row_elements(self, part: str) -> Iterator[ElementTree.Element]:
        """Parse a sheet incrementally, discarding processed rows to keep memory usage bounded."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for sheet_data in document.iterfind(f"*/{self._namespace}sheetData"):
                    yield from sheet_data[:-1]
                    del sheet_data[:-1]
        parser.close()
        for sheet_data in document.iterfind(f"*/{self._namespace}sheetData"):
            yield from sheet_data

    def _typed_text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t")
        text = cell.findtext(self._namespace + "v")
        if cell_type == "inlineStr":
            return "".join(
                self._rich_text(item) for item in cell.findall(self._namespace + "is")
            )
        if text and cell_type == "s":
            return self._strings[int(text)]
        if text and cell_type == "b":
            return "TRUE" if text == "1" else "FALSE"
        return text

    def _rich_text(self, item: ElementTree.Element) -> str:
        runs = [item, *item.findall(self._namespace + "r")]
        return "".join(run.findtext(self._namespace + "t", "") for run in runs)

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _linked_parts(self, part: str) -> dict[str, str]:
        """Return the relationship targets of ``part``, keyed by both ID and the last segment of the type URI."""
        folder, name = posixpath.split(part)
        parts = {}
        for relationship in self._parse(
            posixpath.join(folder, "_rels", f"{name}.rels")
        ):
            target = posixpath.normpath(
                posixpath.join(folder, relationship.attrib["Target"])
            ).lstrip("/")
            parts[relationship.attrib["Id"]] = parts[
                relationship.attrib["Type"].rpartition("/")[2]
            ] = target
        return parts


def _next_column(letters: str) -> str:
    """Return the column after ``letters``, for cells without an explicit cell reference."""
    if not letters:
        return "A"
    if letters[-1] == "Z":
        return _next_column(letters[:-1]) + "A"
    return letters[:-1] + chr(ord(letters[-1]) + 1)
