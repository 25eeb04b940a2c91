"""Tests for workbook parsing, using a reference XML parser and synthetic cells of every type."""

from datetime import datetime, timedelta
from decimal import Decimal
from io import BytesIO
from pathlib import Path
from xml.etree.ElementTree import Element, fromstring
from zipfile import ZipFile, is_zipfile

import pandas as pd

from tests.support import assert_rows, utc
from tillhouse.cli import main
from tillhouse.schemas import SHEET


def read_with_reference_parser(content: bytes) -> list[tuple]:
    if not is_zipfile(BytesIO(content)):
        return []
    archive = ZipFile(BytesIO(content))
    parts = {name[3:]: fromstring(archive.read(name)) for name in archive.namelist()}
    shared_strings = [
        "".join(item.itertext()) for item in parts.get("sharedStrings.xml", [])
    ]
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["_rels/workbook.xml.rels"]
    }
    uses_1904_epoch = parts["workbook.xml"].find("{*}workbookPr").get("date1904")
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    def parse_cell(cell: Element):
        raw_value = cell.findtext("{*}v")
        kind = cell.get("t")
        if kind == "inlineStr" or raw_value is None:
            return "".join(cell.itertext()) or None
        if kind in ("s", "str"):
            return (
                shared_strings[int(raw_value)] if kind == "s" else raw_value
            ) or None
        return {"e": None, "b": True}[kind] if kind else float(raw_value)

    def cast_value(value, kind: str):
        if not isinstance(value, float):
            return value if kind == "string" and value is not True else None
        if kind == "timestamp":
            return epoch + timedelta(seconds=round(value * 86400))
        int_value = int(value) if value.is_integer() else None
        return {
            "string": f"{Decimal(repr(value)).normalize():f}",
            "bigint": int_value,
        }.get(kind, value)

    rows = []
    for sheet in parts["workbook.xml"].iterfind(".//{*}sheet"):
        *_, rel_id = sheet.attrib.values()
        grid = {
            int(row.get("r")): {
                cell.get("r").rstrip("0123456789"): parse_cell(cell) for cell in row
            }
            for row in parts[targets[rel_id]].iterfind(".//{*}row")
        }
        column_letters = {header: letter for letter, header in grid.pop(1, {}).items()}
        for row_no, cells in (
            grid.items() if SHEET.keys() <= column_letters.keys() else ()
        ):
            values = [cells.get(column_letters[name]) for name in SHEET]
            if values != [None] * len(SHEET):
                rows.append(
                    (
                        sheet.get("name"),
                        row_no,
                        *map(cast_value, values, SHEET.values()),
                    )
                )
    return rows


def write_workbook(
    path: Path, sheets: dict[str, list[list[str]]], shared_strings_xml: str
) -> None:
    """Write a minimal XLSX file, omitting the optional row numbers and cell references."""
    indexed_names = list(enumerate(sheets))
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for n, name in indexed_names
    )
    rels_xml = "".join(
        f'<Relationship Target="/xl/tab{n}.xml" Id="r{n}"/>' for n, _ in indexed_names
    )
    with ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/workbook.xml", f"<workbook><sheets>{sheets_xml}</sheets></workbook>"
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr("xl/sharedStrings.xml", f"<sst>{shared_strings_xml}</sst>")
        for n, name in indexed_names:
            rows_xml = "".join(f"<row>{''.join(cells)}</row>" for cells in sheets[name])
            archive.writestr(f"xl/tab{n}.xml", f"<sheetData>{rows_xml}</sheetData>")


def text(content: str) -> str:
    return f'<c t="inlineStr"><is><t xml:space="preserve">{content}</t></is></c>'


def stored(content: object, kind: str = "n") -> str:
    return f'<c t="{kind}"><f t="shared">A1</f><v>{content}</v></c>'


def test_loads_invoice_sheets_and_reports_skipped_inputs(
    spark, tmp_path, capsys, either_size
):
    (tmp_path / "in").mkdir()
    header = [text(name) for name in SHEET]
    shared_strings_xml = "<si/><si><r><t> Tea &amp;</t></r><r><t>&#10;cake</t></r><rPh><t>tii</t></rPh></si>"
    valid_row = [
        stored("5.0E2"),
        stored(1e-7),
        stored(1, "s"),
        *map(stored, (3, 45366.4375, 1.5, 7)),
    ]
    invalid_row = [
        stored(1, "b"),
        "<c/>",
        stored(0, "s"),
        stored(2.5),
        text("today"),
        text("1.5"),
    ]
    sheets = {
        "March &amp; on": [header, valid_row, [stored("#N/A", "e")], invalid_row],
        "Turned": [
            [text("Note"), *header[::-1]],
            [text("x"), text("Norvale")],
            [text("only")],
        ],
        "Twice": [[*header, header[0]], valid_row],
    }
    write_workbook(tmp_path / "in" / "lines.xlsx", sheets, shared_strings_xml)
    # This file is intentionally corrupted by truncation.
    (tmp_path / "in" / "cut.xlsx").write_bytes(
        (tmp_path / "in" / "lines.xlsx").read_bytes()[:300]
    )

    assert (
        main(["workbooks", "--source", f"{tmp_path}/in", "--output", f"{tmp_path}/out"])
        == 0
    )
    sold_at = utc(2024, 3, 15, 10, 30)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").drop("workbook_id"),
        [
            (
                "March & on",
                2,
                "500",
                "0.0000001",
                " Tea &\ncake",
                3,
                sold_at,
                1.5,
                7.0,
                None,
            ),
            ("March & on", 4, *[None] * 8),
            ("Turned", 2, *[None] * 7, "Norvale"),
        ],
    )
    skipped = sorted(
        row.split("\t")[1:3] for row in capsys.readouterr().out.splitlines()[1:]
    )
    assert skipped == [["cut.xlsx", ""], ["lines.xlsx", "Twice"]]
