"""Sample tables with injected edge cases. All values, including the malformed ones, are synthetic test data."""

import random
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

HOT_PATIENT = "P0000000001"
NON_BREAKING_SPACE = "\N{NO-BREAK SPACE}"

# Includes a time in New York's daylight saving gap, times exactly 720 hours and 720 hours plus a microsecond later,
# both sides of a month boundary, and an outlier much earlier than the rest.
_EDGE_CASE_TIMESTAMPS = (
    "2025-03-09 02:30:00",
    "2025-04-08 02:30:00",
    "2025-04-08 02:30:00.000001",
    "2025/11/2T1:30",
    "2025-10-31 23:59:59.9999999",
    "2025-11-01",
    "\t2025-06-01 10:00:00+05:30\n",
    "2023-02-01 08:00:00Z",
    "2025-02-30 10:00:00",
    "2025-06-01 24:00:00",
    "2025-06",
    "soon",
)
_PATIENT_IDS = (
    HOT_PATIENT,
    f"{NON_BREAKING_SPACE}{HOT_PATIENT} ",
    "P0000000002",
    "p0000000002",
    "NOBODY",
    " ",
)
_EDGE_CASE_VALUES = {
    "patient_id": _PATIENT_IDS,
    "first_name": ("élise", " mary ANN ", "A", "\tTab", "😀x"),
    "last_name": ("O'NEIL", "Ng", "李", " "),
    "gender": (" M ", "FEMALE", "other"),
    "date_of_birth": (
        "1900-01-01",
        "1/1/1900",
        " 1996/12/31\n",
        "31/02/1980",
        "2030-01-01",
        "04/03/80",
    ),
    "state": (" qv", "n/a", "ZZ"),
    "email": ("SHARED@EXAMPLE.TEST", "other@example.test", NON_BREAKING_SPACE),
    "signup_at": _EDGE_CASE_TIMESTAMPS,
    "appointment_id": ("A-HOT", " A-HOT", " "),
    "provider_name": ("On-Call Pool", ' Dr. "Q", MD\\', "line\nbreak"),
    "appointment_type": ("rare type", "Progress Check "),
    "scheduled_at": _EDGE_CASE_TIMESTAMPS,
    "status": ("completed", "NO SHOW", "Canceled", " completed", "no-show"),
    "duration_minutes": (
        "0.4",
        "0.5",
        "1e2",
        "2147483647",
        "2147483647.5",
        "43200",
        "30 min",
        "nan",
    ),
    "price_usd": (
        "-250.005",
        "0",
        "1.005",
        "99999999.994",
        "99999999.995",
        ".5e1",
        "$5",
        "inf",
    ),
    "result_id": ("L-HOT", " "),
    "test_name": ("Glycovar Index", "Hepatase", "Osteprin ", "unheard of"),
    "result_value": (
        "0",
        "-0",
        "7.0",
        "4.9",
        "-3",
        "NaN",
        "-nan",
        "+INF",
        "-Infinity",
        "1e9",
        "5d",
        "0x1p3",
        "1_0",
    ),
    "unit": ("%", " % ", "furlongs"),
    "collected_at": _EDGE_CASE_TIMESTAMPS,
}

# Ingestion timestamps at and around month-close and batch boundaries.
_LOAD_TIMES = (
    datetime(2025, 4, 5, 23, 59, 59, 999999, tzinfo=UTC),
    datetime(2025, 4, 6, tzinfo=UTC),
    datetime(2025, 4, 8, 2, 30, tzinfo=UTC),
    datetime(2025, 11, 1, tzinfo=UTC),
    datetime(2025, 11, 2, 5, 30, tzinfo=UTC),
    datetime(2025, 11, 2, 6, 30, tzinfo=UTC),
    datetime(2025, 12, 1, tzinfo=UTC),
    datetime(2026, 2, 20, tzinfo=UTC),
)

_INBOX_FILES = {
    "header only.csv": ["appointment_id"],
    "empty header.csv": ["", "", "A1", "A1,P1"],
    "drifting.csv": [
        '\N{BYTE ORDER MARK}"Status", appointment_id ,,status,Zone,"a,b"\r',
        'completed,A1,,second,"x ""y"", z",\r',
        '"",5\'11" tall,,,,\r\r',
        '"closed"early,A2,,,,',
        'completed,"open,A3,,,',
        '\N{BYTE ORDER MARK}"Status", appointment_id ,,status,Zone,"a,b"',
        "\r",
        " ",
        ",,,,,",
        '"' + 'long ""note"", ' * 2000 + '",A4,,,,',
    ],
}


def _generate_row_variants(rows: list[dict], rng: random.Random) -> list[dict]:
    """Return mutated copies of random rows, covering ties within a load, later versions and new keys."""
    key_column, *value_columns = [
        column for column in rows[0] if not column.startswith("_")
    ]
    variants = []
    for i in range(len(rows) // 2):
        row = dict(rng.choice(rows))
        if rng.random() < 0.5:
            row[key_column] = f"X{i}"
        if key_column != "patient_id" and rng.random() < 0.6:
            row["patient_id"] = HOT_PATIENT
        if rng.random() < 0.4:
            row["_ingested_at"] = rng.choice(_LOAD_TIMES)
        for column in rng.sample([key_column, *value_columns], rng.randint(0, 3)):
            row[column] = rng.choice((None, "", *_EDGE_CASE_VALUES[column]))
        variants.append(row)
    return variants + [rng.choice(rows)] * (len(rows) // 4)


def _build_inbox_lines() -> list[dict]:
    lines = [(name, text) for name, texts in _INBOX_FILES.items() for text in texts]
    return [
        {
            "line_id": 10**12 + i,
            "file_name": name,
            "received_at": _LOAD_TIMES[i % 3],
            "line_text": text,
        }
        for i, (name, text) in enumerate(lines)
    ]


def write_edge_case_tables(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    """Copy the clinic tables from `source_dir` to `target_dir`, adding edge-case rows and randomizing row order."""
    rng = random.Random(seed)
    for name in ("patients", "appointments", "lab_results", "inbox_lines"):
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        rows += (
            _build_inbox_lines()
            if name == "inbox_lines"
            else _generate_row_variants(rows, rng)
        )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    for name in ("lab_reference_ranges", "revised_ranges", "export_records"):
        shutil.copyfile(source_dir / f"{name}.parquet", target_dir / f"{name}.parquet")
