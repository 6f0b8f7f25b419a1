"""Slow and obvious versions of the rules, in plain Python, for the jobs to be compared with."""

import csv
import io
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterable
from itertools import groupby
from xml.dom import minidom

MONTH = re.compile(r"20[0-9]{2}-[0-9]{2}")


def digits(text: str | None) -> str:
    return "".join(character for character in text or "" if character in "0123456789")


def normalize_key(text: str | None) -> str:
    return ("0" * 14 + digits(text))[-14:]


def parse_as_of_month(as_of: str | None) -> str | None:
    if as_of in (None, ""):
        return "current"
    return as_of.strip() if MONTH.fullmatch(as_of.strip()) else None


def parse_csv_rows(text: str, delimiter: str) -> list[list[str]]:
    return [
        row
        for row in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        if row
    ]


def parse_dump_records(content: bytes) -> list[tuple]:
    rows = parse_csv_rows(content.decode(errors="replace"), ";")
    return [tuple(value or None for value in (row + [""] * 30)[:30]) for row in rows]


def extract_record_pairs(fields: tuple) -> set[tuple[str, str]]:
    key = "".join(
        digits(part).rjust(width, "0") for part, width in zip(fields, (8, 4, 2))
    )
    if None in fields[:3] or len(key) > 14:
        return set()
    values = map(digits, [fields[11], *re.split("[,;|]", fields[12] or "")])
    return {
        (key, value.rjust(7, "0"))
        for value in values
        if len(value) <= 7 and value.strip("0")
    }


def unpack(file: dict) -> tuple[str, str | None, bytes | None]:
    """A downloaded file's status, and its data member's name and content."""
    name = file["file_name"].lower()
    if not MONTH.fullmatch(file["folder_name"]):
        return "bad_folder", None, None
    if not (name.startswith("estabelecimentos") and name.endswith(".zip")):
        return "not_shard", None, None
    if not file["file_bytes"]:
        return "zero_bytes", None, None
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["file_bytes"]))
        for member in archive.namelist():
            if re.search(r"(?i)\.(csv|txt|estabele)$", member):
                return "ok", member, archive.read(member)
    except (zipfile.BadZipFile, zlib.error):
        return "corrupt", None, None
    return "no_data_member", None, None


def ready_months(files: list[dict]) -> dict[str, bool]:
    """For each month with shards, whether all of them are sound."""
    statuses = defaultdict(set)
    for file in files:
        if (status := unpack(file)[0]) not in ("bad_folder", "not_shard"):
            statuses[file["folder_name"]].add(status)
    return {month: found == {"ok"} for month, found in sorted(statuses.items())}


def extract_archive_pairs(
    files: list[dict], months: Iterable[str]
) -> set[tuple[str, str, str]]:
    return {
        (file["folder_name"], *pair)
        for file in files
        if file["folder_name"] in months
        for fields in parse_dump_records(unpack(file)[2] or b"")
        for pair in extract_record_pairs(fields)
    }


def intervals(pairs: Iterable[tuple[str, str, str]], months: list[str]) -> list[tuple]:
    """The intervals of ``month, key, code`` rows."""
    held, found = set(pairs), []
    for pair in {row[1:] for row in held}:
        for present, run in groupby(months, key=lambda month: (month, *pair) in held):
            run = list(run)
            if present:
                found.append(
                    (*pair, run[0], None if run[-1] == months[-1] else run[-1])
                )
    return found


def get_codes_as_of(key_intervals: Iterable[tuple], month: str) -> list[str]:
    """The codes that count in a month, or currently, among one key's intervals."""
    if month == "current":
        return sorted({code for _, code, _, end in key_intervals if end is None})
    return sorted(
        {
            code
            for _, code, start, end in key_intervals
            if start <= month <= (end or "9")
        }
    )


def sniff_delimiter(content: bytes) -> tuple[int, int, str]:
    sample = content.decode(errors="ignore").replace("\r\n", "\n")[:4096]
    semicolons = sample.count(";")
    commas = sample.count(",")
    return semicolons, commas, "," if commas >= semicolons else ";"


def parse_upload_rows(upload: dict) -> list[list[str]] | str:
    """An upload's rows, the header first, or the reason why it has none."""
    name = upload["file_name"].lower()
    content = upload["file_bytes"]
    if name.endswith((".csv", ".txt")):
        text = content.decode(errors="ignore").removeprefix(
            "\N{ZERO WIDTH NO-BREAK SPACE}"
        )
        return (
            parse_csv_rows(text, upload["sep"] or sniff_delimiter(content)[2])
            or "unreadable"
        )
    if not name.endswith(".xlsx"):
        return "unsupported_type"
    try:
        return _parse_sheet_rows(
            zipfile.ZipFile(io.BytesIO(content)), (upload["sheet"] or "").strip()
        )
    except zipfile.BadZipFile:
        return "unreadable"


def _parse_sheet_rows(book: zipfile.ZipFile, wanted: str) -> list[list[str]] | str:
    def find(part: str, tag: str) -> list:
        return minidom.parseString(book.read(f"xl/{part}")).getElementsByTagName(tag)

    def text(node, tag: str) -> str:
        return "".join(
            c.data for found in node.getElementsByTagName(tag) for c in found.childNodes
        )

    sheets = {
        s.getAttribute("name"): s.getAttribute("r:id")
        for s in find("workbook.xml", "sheet")
    }
    active = int(find("workbook.xml", "workbookView")[0].getAttribute("activeTab") or 0)
    if (link := sheets.get(wanted or list(sheets)[active])) is None:
        return "unknown_sheet"
    links = find("_rels/workbook.xml.rels", "Relationship")
    (part,) = (
        found.getAttribute("Target")
        for found in links
        if found.getAttribute("Id") == link
    )
    strings = [text(string, "t") for string in find("sharedStrings.xml", "si")]
    height = max((int(row.getAttribute("r")) for row in find(part, "row")), default=0)
    grid = [[] for _ in range(height)]
    for cell in find(part, "c"):
        place = cell.getAttribute("r")
        value = text(cell, "v") + text(cell, "t")
        row = grid[int(place[1:]) - 1]
        row += [""] * (ord(place[0]) - ord("A") - len(row))
        row.append(strings[int(value)] if cell.getAttribute("t") == "s" else value)
    return grid


def count_keys_per_column(grid: list[list[str]]) -> list[int]:
    header, *rows = grid
    return [
        sum(len(digits(row[at])) >= 14 for row in rows if at < len(row))
        for at in range(len(header))
    ]


def extract_upload_keys(upload: dict, detect: bool = False) -> set[str] | str:
    """An upload's keys, or the reason why it cannot be answered."""
    if parse_as_of_month(upload["as_of"]) is None:
        return "bad_month"
    grid = parse_upload_rows(upload) or "no_keys"
    if isinstance(grid, str):
        return grid
    hits = count_keys_per_column(grid)
    columns = [hits.index(max(hits)) if detect and hits else 0]
    if wanted := (upload["cnpj_col"] or "").strip():
        columns = [at for at, name in enumerate(grid[0]) if name == wanted][:1]
    if upload["file_name"].lower().endswith(".xlsx") and columns and grid[0]:
        columns = [at for at, name in enumerate(grid[0]) if name == grid[0][columns[0]]]
    if not columns:
        return "unknown_column"
    return {
        normalize_key("".join(row[at : at + 1])) for row in grid[1:] for at in columns
    } or "no_keys"
