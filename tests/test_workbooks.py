"""Reading workbooks, from small made-up .xlsx files."""

from __future__ import annotations

import tracemalloc
import zipfile

import pytest

from edupanel.functions.checks import DataCheckError
from edupanel.plans import register

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEADER = ["anio", "tipo_univ", "NIVEL_ACADEM", "OF_ACADEM", "DISCIP_OCDE", "DISCIP_ESPECIF", "TIPO_ALUMNO", "U_MED", "VALOR"]


def workbook(path, sheet: str, strings: str = "") -> None:
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{OFFICE}"><sheets><sheet name="a" sheetId="7" r:id="x9"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="x9" Target="/xl/worksheets/data.xml"/></Relationships>')
        book.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData></worksheet>')
        if strings:
            book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{strings}</sst>')


def row(*values) -> str:
    """Cells without references; None leaves an empty cell."""
    cell = lambda v: "<c/>" if v is None else f'<c t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>' if isinstance(v, str) else f"<c><v>{v}</v></c>"
    return f"<row>{''.join(map(cell, values))}</row>"


def test_intake_reports_each_workbook(spark, tmp_path):
    graduate = (2020, "Pública", "Grado", "Otros", "Rama", "Física", "EGRESADOS", "Personas", 5)
    workbook(tmp_path / "one.xlsx", row(*HEADER) + 2 * row(*graduate) + row(2021, "Pública", "Pregrado", "Otros", "Rama", "Arte", "EGRESADOS", None, 3)
             + row(2022, "Privado", None, None, "Rama", "Arte", "EGRESADOS", None, 4) + row(2022, "Privado", "Grado", "Otros", "Rama", "Arte", "EGRESADOS", None, None))
    workbook(tmp_path / "two.xlsx", row("more", *reversed(HEADER)) + row("?", *reversed((*graduate[:6], "ESTUDIANTES", None, 8))))
    got = register.register_workbook_intake(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [("one.xlsx", 5, 2020, 2022, 2, 14, 10), ("two.xlsx", 1, 2020, 2020, 1, 0, 0)]


def test_missing_columns_are_named(spark, tmp_path):
    workbook(tmp_path / "good.xlsx", row(*HEADER))
    workbook(tmp_path / "bad.xlsx", row(*HEADER[:-1]))
    with pytest.raises(DataCheckError, match="bad.xlsx.*VALOR"):
        register.register_workbook_intake(spark, str(tmp_path))
