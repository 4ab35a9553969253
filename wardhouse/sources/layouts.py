"""Infer a CSV file's layout from its first bytes, without reading the rest of the file."""

import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

from wardhouse.sources.files import Folder, escape_glob

DELIMITER_NAMES = {",": "comma", ";": "semicolon", "\t": "tab", "|": "pipe"}

_HEADER_READ_SIZES = (2**12, 2**18, 2**24)
_CONCURRENT_READS = 16

# A quoted name starts at a field boundary. If it is truncated, the match extends to the end of the buffer.
_QUOTED_NAME = r'(?<![^,;\t|\r\n])"(?:[^"]++|"")*+(?:"|\Z)'
_FIRST_RECORD = re.compile(rf"([\r\n]*+)((?:{_QUOTED_NAME}|[^\r\n])*+)(\r?\n|\r|)")


class UnreadableFiles(ValueError):
    """Raised when the files at a path cannot be read as CSV with a header."""


class Layout(NamedTuple):
    """A file's column names, delimiter, final line terminator character, and number of lines before the data."""

    header: tuple[str, ...]
    delimiter: str
    line_end: str
    header_lines: int


def _parse_layout(blank_lines: str, header: str, terminator: str) -> Layout:
    delimiter = max(DELIMITER_NAMES, key=re.sub(_QUOTED_NAME, "", header).count)
    sep_pattern = re.escape(delimiter)
    fields = re.findall(
        rf'{sep_pattern}(?:"((?:[^"]++|"")*+)"(?={sep_pattern}|\Z)|([^{sep_pattern}]*))',
        delimiter + header,
    )
    names = [
        quoted.replace('""', '"') or plain or f"column_{n}"
        for n, (quoted, plain) in enumerate(fields, start=1)
    ]
    line_end = terminator[-1:] or "\n"
    return Layout(
        tuple(names), delimiter, line_end, (blank_lines + header).count(line_end) + 1
    )


def list_files(spark: SparkSession, path: str) -> list[str]:
    """List the file at `path`, or all non-hidden files under it recursively."""
    return sorted(
        map(
            unquote,
            spark.read.text(escape_glob(path), recursiveFileLookup=True).inputFiles(),
        )
    )


def file_name(path: str) -> str:
    """Return the basename of a path."""
    return path.rpartition("/")[2]


def group_files_by_layout(
    spark: SparkSession, files: Iterable[str]
) -> dict[Layout, list[str]]:
    """Group files by layout, skipping those with no records. All files must be on the same file system.

    The delimiter is the candidate that occurs most often outside quotes in the header, defaulting to a comma.
    """
    files = list(files)
    folder = Folder(spark, files[0]) if files else None

    def read_layout(file: str) -> Layout | None:
        for size in _HEADER_READ_SIZES:
            buffer = folder.read_head(file, size)
            header_match = _FIRST_RECORD.match(
                buffer.decode("utf-8-sig", errors="replace")
            )
            if header_match.end() < header_match.endpos or len(buffer) < size:
                return (
                    _parse_layout(*header_match.groups()) if header_match[2] else None
                )
        raise UnreadableFiles(f"the header of {file} does not end")

    files_by_layout: dict[Layout, list[str]] = {}
    with ThreadPoolExecutor(_CONCURRENT_READS) as pool:
        for file, layout in zip(files, pool.map(read_layout, files), strict=True):
            if layout:
                files_by_layout.setdefault(layout, []).append(file)
    return files_by_layout
