"""Round trips through text files and workbooks. The damaged files here are made up for the test."""

import csv
import html
import io
import os
import random
import re
import zipfile
from collections import defaultdict
from dataclasses import replace
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr

import pyarrow.parquet as pq

from cohortlab.config import DEFAULTS
from cohortlab.plans import ingest
from cohortlab.storage.outputs import OutputStore
from tests.support import assert_same_rows, sorted_rows, write_sources

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def links(*targets: tuple[str, str]) -> str:
    relationships = (
        f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return (
        f'<Relationships xmlns="{namespace}">{"".join(relationships)}</Relationships>'
    )


def make_workbook(sheets: dict[str, list[list] | str]) -> bytes:
    """Build an XLSX workbook from rows or raw XML, alternating between shared, inline and rich-text strings."""
    shared_strings = []

    def render_cell(row_no: int, col_idx: int, value) -> str:
        cell_ref = f"{chr(64 + col_idx // 26) if col_idx >= 26 else ''}{chr(65 + col_idx % 26)}{row_no}"
        if isinstance(value, int):
            return f'<c r="{cell_ref}"><f>{value}+0</f><v>{value}</v></c>'
        rich_text = f"<r><t>{escape(value[:2])}</t></r><r><rPr><b/></rPr><t>{escape(value[2:])}</t></r>"
        body = rich_text if row_no % 2 else f"<t>{escape(value)}</t>"
        if col_idx % 2:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{body}</is></c>'
        shared_strings.append(f"<si>{body}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no: int, values: list) -> str:
        cells = (
            render_cell(row_no, col_idx, value)
            for col_idx, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    part_names = [
        f"worksheets/sheet{number}.xml" for number in range(len(sheets), 0, -1)
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="9" r:id="r{n}"/>'
        for n, name in enumerate(sheets)
    )
    parts = {
        "_rels/.rels": links(("officeDocument", "/xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": links(
            *(("worksheet", name) for name in part_names),
            ("sharedStrings", "texts.xml"),
        ),
    }
    for name, rows in zip(part_names, sheets.values()):
        body = (
            rows
            if isinstance(rows, str)
            else "".join(
                render_row(n, values) for n, values in enumerate(rows, 1) if values
            )
        )
        parts[f"xl/{name}"] = (
            f"<worksheet {MAIN}><sheetData>{body}</sheetData></worksheet>"
        )
    parts["xl/texts.xml"] = f"<sst {MAIN}>{''.join(shared_strings)}</sst>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, part in parts.items():
            archive.writestr(name, part)
    return buffer.getvalue()


def submit(
    data_dir, files: dict[str, bytes], sent: datetime = datetime(2024, 1, 1)
) -> str:
    rows = [
        {"file_path": path, "received_at": sent, "file_bytes": data}
        for path, data in files.items()
    ]
    return write_sources(data_dir, source_files=rows)


def test_school_list_ingest_parses_quoted_fields_and_quarantines_bad_files(
    spark, tmp_path
):
    edge_case_text = '\ufeff\r\n"no"\tschool\r\n\n1\t" É\t""x""\r\n"\t NA \r\n2\n3\t5" rule\ta\rb\tx\ty\n\t'
    files = {
        "schools/odd.txt": edge_case_text.encode(),
        "schools/long.txt": b"header\n"
        + b'1\t"'
        + b'x""' * 50_000
        + b'"'
        + b"\t" * 50_000,
        "schools/header.txt": b"no\tschool\ttype\n",
        "schools/empty.txt": b"",
        "schools/latin.txt": "header\n1\tÉcole\n".encode("latin-1"),
        "schools/cut.txt": b'header\n1\tOak\tMagnet\n2\t"Elm""',
        "roster/elsewhere.txt": b"header\n1\tOak\tMagnet\n",
    }
    schools_df = ingest.school_list_ingest(
        spark, submit(tmp_path / "in", files), output_dir=tmp_path
    )
    edge_case_rows = [
        (1, 'É\t"x"\r\n', None),
        (2, None, None),
        (3, '5" rule', "a\rb"),
        (4, None, None),
    ]
    assert_same_rows(
        schools_df,
        [("schools/odd.txt", *row) for row in edge_case_rows]
        + [("schools/long.txt", 1, 'x"' * 50_000, None)],
    )
    reasons = {"empty": "empty_file", "latin": "not_utf8", "cut": "ends_inside_quotes"}
    quarantined_df = OutputStore(spark, tmp_path).quarantine("school_lists").read()
    assert_same_rows(
        quarantined_df,
        [(f"schools/{name}.txt", reason) for name, reason in reasons.items()],
    )


def test_sample_school_lists_match_stdlib_csv_reader(spark, small_dir):
    expected = []
    for path, _, content in (
        row.values()
        for row in pq.read_table(f"{small_dir}/source_files.parquet").to_pylist()
    ):
        try:
            lines = io.StringIO(
                content.decode("utf-8-sig") if path.startswith("schools/") else "",
                newline="",
            )
            records = [
                record
                for record in csv.reader(lines, delimiter="\t", strict=True)
                if record
            ]
        except (UnicodeDecodeError, csv.Error):
            continue
        for row_no, record in enumerate(records[1:], 1):
            values = (value.strip(" ") for value in [*record, "", ""][1:3])
            expected.append(
                (
                    path,
                    row_no,
                    *(None if value in ("", "NA") else value for value in values),
                )
            )
    assert_same_rows(ingest.school_list_ingest(spark, small_dir), expected)


def test_random_workbook_cells_round_trip(spark, tmp_path):
    rng = random.Random(8)
    values = [
        None,
        None,
        0,
        41,
        "< 10",
        " padded ",
        " ",
        "É & <b>",
        "two\nlines",
        "😀😀😀",
    ]
    workbooks = {
        f"any/{number}.xlsx": {
            name: [rng.choices(values, k=rng.randint(0, 30)) for _ in range(6)]
            for name in ("b & b", "a")
        }
        for number in range(10)
    }
    expected = [
        (path, sheet_no, name, row_no, column_no, str(value).strip(" "))
        for path, sheets in workbooks.items()
        for sheet_no, (name, rows) in enumerate(sheets.items(), 1)
        for row_no, row in enumerate(rows, 1)
        for column_no, value in enumerate(row, 1)
        if value not in (None, " ")
    ]
    data_dir = submit(
        tmp_path, {path: make_workbook(sheets) for path, sheets in workbooks.items()}
    )
    assert_same_rows(ingest.workbook_cells(spark, data_dir), expected)


def test_parses_edge_case_cells_and_quarantines_unreadable_workbooks(spark, tmp_path):
    edge_case_xml = (
        '<row><c t="str"><f>A2</f><v>a_x000D_b_x005F_x0041_</v></c><c/><c><f>1+1</f></c><c><v>1.50</v></c></row>'
        '<row r="7"><c r="AB7" t="inlineStr"><is><t>word</t><rPh><t>hint</t></rPh></is></c></row>'
    )
    files = {
        "a/odd.xlsx": make_workbook({"s": edge_case_xml}),
        "a/cut.xlsx": make_workbook({"s": [["x"]]})[:-30],
        "a/broken.xlsx": make_workbook({"good": [["x"]], "bad": "<row>"}),
        "a/dangling.xlsx": make_workbook({"s": '<row><c t="s"><v>-1</v></c></row>'}),
        "a/empty.xlsx": b"",
        "a/old.xls": b"\xd0\xcf\x11\xe0",
        "a/list.txt": b"text",
    }
    cells_df = ingest.workbook_cells(
        spark, submit(tmp_path / "in", files), output_dir=tmp_path
    )
    expected = [(1, 1, "a\rb_x0041_"), (1, 4, "1.50"), (7, 28, "word")]
    assert_same_rows(cells_df, [("a/odd.xlsx", 1, "s", *cell) for cell in expected])
    corrupt_files = [
        (f"a/{name}.xlsx", "damaged_workbook") for name in ("cut", "broken", "dangling")
    ]
    quarantined_df = OutputStore(spark, tmp_path).quarantine("workbooks").read()
    assert_same_rows(
        quarantined_df,
        [*corrupt_files, ("a/empty.xlsx", "empty_file"), ("a/old.xls", "legacy_xls")],
    )


def test_enrollment_ingest_maps_columns_by_position_and_header_and_is_idempotent(
    spark, tmp_path
):
    header = [
        "female",
        *["misleading"] * 17,
        "male",
        "Black",
        "female",
        "male",
        "hispanic",
    ]
    data_row = [
        1,
        "Metro",
        2,
        "Oak HS",
        "x",
        *range(10, 22),
        "< 10",
        56,
        25,
        " 44 ",
        99,
        "41*",
    ]
    files = {
        "enrollment/a.xlsx": make_workbook(
            {
                "notes": [["x"], ["y"]],
                "buildings": [header, data_row, [], [None, "Rural"]],
            }
        ),
        "enrollment/headless.xlsx": make_workbook({"buildings": [[], data_row]}),
        "enrollment/renamed.xlsx": make_workbook({"Buildings": [header, data_row]}),
    }
    data_dir = submit(tmp_path / "in", files)
    expected = [
        (
            "enrollment/a.xlsx",
            2,
            "Metro",
            "Oak HS",
            *range(10, 22),
            None,
            44,
            56,
            None,
            None,
        ),
        ("enrollment/a.xlsx", 4, "Rural", *[None] * 18),
        ("enrollment/headless.xlsx", 2, "Metro", "Oak HS", *range(10, 22), *[None] * 5),
    ]
    for _ in range(2):
        assert_same_rows(
            ingest.enrollment_workbook_ingest(spark, data_dir, output_dir=tmp_path),
            expected,
        )
    quarantined_df = (
        OutputStore(spark, tmp_path).quarantine("enrollment_workbooks").read()
    )
    assert_same_rows(quarantined_df, [("enrollment/renamed.xlsx", "sheet_missing")])

    updated_files = {
        "enrollment/a.xlsx": make_workbook({"buildings": [header, data_row]})
    }
    data_dir = submit(tmp_path / "again", updated_files, sent=datetime(2024, 2, 1))
    assert_same_rows(
        ingest.enrollment_workbook_ingest(spark, data_dir, output_dir=tmp_path),
        expected[::2],
    )


def test_roster_upsert_keeps_latest_entry_for_out_of_order_batches(spark, tmp_path):
    initial_roster = [
        ("P1", "Oak"),
        ("P1", "Elm"),
        ("P2", "Oak"),
        ("P2", "Oak"),
        ("P2", "Ash"),
        (None, "Oak"),
    ]
    data_dir = write_sources(
        tmp_path / "in",
        roster=[
            {"patient_id": name, "school": school} for name, school in initial_roster
        ],
    )
    batches = {
        "newer": {
            "a": [["P1", "Fir", 7], ["P3", "Fir"], ["P1"], [None, "Fir"]],
            "b": [["P3", "Yew", "S3", "remark"]],
        },
        "older": {"z": [["P1", "Stale"], ["p2", "Pine"]]},
    }
    for age_seconds, (batch, workbooks) in enumerate(batches.items()):
        for name, rows in workbooks.items():
            path = tmp_path / batch / "roster" / f"{name}.xlsx"
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(
                make_workbook(
                    {"first": [["id"], *rows], "second": [["id"], ["P2", "Ignored"]]}
                )
            )
            os.utime(path, (1_700_000_000 - age_seconds,) * 2)
    for batch in ("newer", "older", "newer"):
        roster_df = ingest.roster_workbook_upsert(
            spark, data_dir, drop_dir=tmp_path / batch, output_dir=tmp_path
        )

    upserted_rows = [
        ("P1", None, None, "a"),
        ("P3", "Yew", "S3", "b"),
        ("p2", "Pine", None, "z"),
    ]
    unchanged_rows = [("P2", "Oak", None, None), ("P2", "Ash", None, None)]
    assert_same_rows(
        roster_df,
        [(*row[:3], f"roster/{row[3]}.xlsx") for row in upserted_rows] + unchanged_rows,
    )
    quarantined_df = OutputStore(spark, tmp_path).quarantine("roster_workbooks").read()
    assert_same_rows(quarantined_df, [("roster/a.xlsx", 5, "no_patient_id")])


def test_nested_drop_dir_preserves_relative_file_paths(spark, tmp_path):
    paths = ["schools/a.txt", "schools/2024/a.txt", "schools/old é/schools/a.txt"]
    drop_dir = tmp_path / "drop 1"
    for path in paths:
        (drop_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (drop_dir / path).write_text("type;school\nMagnet;Oak\n")
    (drop_dir / "schools/old é/empty.txt").touch()
    config = replace(DEFAULTS, school_list_separator=";", school_list_columns=(2, 1))
    schools_df = ingest.school_list_ingest(
        spark, tmp_path, config=config, drop_dir=f"{drop_dir}/", output_dir=tmp_path
    )
    assert_same_rows(schools_df, [(path, 1, "Oak", "Magnet") for path in paths])
    quarantined_df = OutputStore(spark, tmp_path).quarantine("school_lists").read()
    assert_same_rows(quarantined_df, [("schools/old é/empty.txt", "empty_file")])


def test_latest_workbook_version_determines_rows_and_quarantine_status(spark, tmp_path):
    def make_school_workbook(school: str, sheet: str = "fy24") -> bytes:
        return make_workbook({sheet: [["header"], [school, "Metro"]]})

    batches = [
        (
            2,
            {
                "a": make_school_workbook("A"),
                "b": make_school_workbook("B"),
                "c": b"damaged",
                "d": b"damaged",
            },
        ),
        (
            3,
            {
                "a": make_school_workbook("A", "renamed"),
                "d": make_school_workbook("D"),
                "e": b"damaged",
            },
        ),
        (
            1,
            {
                "a": make_school_workbook("Stale"),
                "b": b"damaged",
                "c": make_school_workbook("Stale"),
            },
        ),
    ]
    config = replace(DEFAULTS, enrollment_sheet="fy24", enrollment_columns=(2, 1, 3))
    for month, workbooks in batches:
        files = {
            f"{source}/{name}.xlsx": data
            for name, data in workbooks.items()
            for source in ("enrollment", "roster")
        }
        data_dir = submit(tmp_path / str(month), files, datetime(2024, month, 1))
        enrollment_df = ingest.enrollment_workbook_ingest(
            spark, data_dir, config=config, output_dir=tmp_path
        )
        ingest.roster_workbook_upsert(spark, data_dir, output_dir=tmp_path)
    assert_same_rows(
        enrollment_df.select("district", "school"), [("Metro", "B"), ("Metro", "D")]
    )
    for source, names in (("enrollment", "ace"), ("roster", "ce")):
        quarantined_df = (
            OutputStore(spark, tmp_path)
            .quarantine(f"{source}_workbooks")
            .read()
            .select("file_path")
        )
        assert_same_rows(quarantined_df, [(f"{source}/{name}.xlsx",) for name in names])


def parse_cells_with_regex(content: bytes) -> list[tuple]:
    """Parse workbook cells with regexes as an independent reference. Only handles the sample data's simple XML."""

    def extract_text(xml: str) -> str:
        return html.unescape(
            "".join(re.findall(r"<[tv](?: [^>]*)?>(.*?)</[tv]>", xml, re.DOTALL))
        )

    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    targets = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="([^"]*)"', parts["xl/_rels/workbook.xml.rels"]
        )
    )
    shared_strings = [
        extract_text(item)
        for item in parts.get("xl/sharedStrings.xml", "").split("<si>")[1:]
    ]
    sheets = re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    )
    cell_pattern = re.compile(
        r'<c r="([A-Z]?)([A-Z])(\d+)"([^>/]*)>(.*?)</c>', re.DOTALL
    )
    return [
        (
            sheet_no,
            name,
            int(row_no),
            26 * (ord(col_prefix or "@") - 64) + ord(col_letter) - 64,
            value,
        )
        for sheet_no, (name, rel_id) in enumerate(sheets, 1)
        for col_prefix, col_letter, row_no, attrs, body in cell_pattern.findall(
            parts[f"xl/{targets[rel_id]}"]
        )
        if (
            value := (
                shared_strings[int(extract_text(body))]
                if attrs == ' t="s"'
                else extract_text(body)
            ).strip(" ")
        )
    ]


def test_sample_workbooks_match_reference_parser(spark, small_dir):
    files = (
        pq.read_table(f"{small_dir}/source_files.parquet")
        .sort_by("file_path")
        .sort_by("received_at")
    )
    cells = [
        (path, *cell)
        for path, _, content in (row.values() for row in files.to_pylist())
        if zipfile.is_zipfile(io.BytesIO(content))
        for cell in parse_cells_with_regex(content)
    ]
    assert_same_rows(ingest.workbook_cells(spark, small_dir), cells)

    entries = defaultdict(dict)
    for path, sheet_no, _, row_no, column_no, value in cells:
        if path.startswith("roster/") and sheet_no == 1 and row_no > 1:
            entries[path, row_no][column_no] = value
    latest_by_patient = {
        row[1]: (row[1], row.get(2), row.get(3), path)
        for (path, _), row in entries.items()
        if 1 in row
    }
    initial_roster = set(sorted_rows(pq.read_table(f"{small_dir}/roster.parquet")))
    unchanged_rows = [
        (*row, None)
        for row in initial_roster
        if row[0] is not None and row[0] not in latest_by_patient
    ]
    assert_same_rows(
        ingest.roster_workbook_upsert(spark, small_dir),
        [*latest_by_patient.values(), *unchanged_rows],
    )
