"""Helpers for building synthetic XLSX workbooks in tests."""

import io
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEADER = ["Cycle_Index", "Current(A)", "Voltage(V)", "Discharge_Capacity(Ah)"]


def make_workbook(sheets, inline=False, addresses=True, tear=None):
    """Return XLSX bytes with sheets stored in reverse tab order, truncating the XML of the sheet named by ``tear``."""
    shared_strings = []

    def render_cell(address, value):
        address_attr = f' r="{address}"' if addresses else ""
        if value is None:
            return f"<c{address_attr}/>"
        if isinstance(value, bool):
            return f'<c{address_attr} t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return f"<c{address_attr}><v>{value!r}</v></c>"
        if value.startswith("#"):
            return f'<c{address_attr} t="e"><v>{value}</v></c>'
        if inline:
            return f'<c{address_attr} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r></si>"
        )
        return f'<c{address_attr} t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number, values):
        cells = "".join(
            render_cell(f"{chr(65 + column_index)}{row_number}", value)
            for column_index, value in enumerate(values)
        )
        return (
            f'<row r="{row_number}">{cells}</row>'
            if addresses
            else f"<row>{cells}</row>"
        )

    def render_relationships(relationships):
        elements = (
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
            for rel_id, rel_type, path in relationships
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    parts = {}
    tabs_xml = ""
    relationships = [("s", "sharedStrings", "/xl/sharedStrings.xml")]
    for tab_index, (name, rows) in enumerate(sheets.items()):
        rows_xml = "".join(
            render_row(row_number, values)
            for row_number, values in enumerate(rows, start=1)
        )
        part_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        part_path = f"worksheets/sheet{len(sheets) - tab_index}.xml"
        parts[f"xl/{part_path}"] = part_xml[:-30] if name == tear else part_xml
        tabs_xml += f'<sheet name={quoteattr(name)} sheetId="{tab_index + 1}" r:id="t{tab_index}"/>'
        relationships.append((f"t{tab_index}", "worksheet", part_path))
    parts["_rels/.rels"] = render_relationships(
        [("w", "officeDocument", "xl/workbook.xml")]
    )
    parts["xl/_rels/workbook.xml.rels"] = render_relationships(relationships)
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{tabs_xml}</sheets></workbook>'
    )
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
    )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, part_xml in parts.items():
            archive.writestr(name, part_xml)
    return buffer.getvalue()


def make_discharge_workbook(capacity_by_cycle):
    """Return a workbook with one discharge sample per cycle at the given capacity."""
    return make_workbook(
        {
            "Data": [
                HEADER,
                *(
                    [cycle, -1.0, 3.7, capacity]
                    for cycle, capacity in capacity_by_cycle.items()
                ),
            ]
        }
    )


def make_fading_workbook(first_cycle, last_cycle):
    """Return a workbook for an inclusive cycle range of a 1.1 Ah cell that reaches end of life at cycle 74."""
    return make_discharge_workbook(
        {cycle: 1.1 - 0.003 * cycle for cycle in range(first_cycle, last_cycle + 1)}
    )


def write_tree(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)
