"""Tests for CSV I/O, scratch storage and the warehouse. All malformed files are synthetic."""

import csv
import gzip
import io
import random
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import load_time
from tests.comparison import assert_rows_equal, to_tuples
from tests.example import write_files
from wardhouse.operators.frames import create_local_df
from wardhouse.plans.maintenance import compact, find_unreferenced_folders
from wardhouse.session import run_for_each, settings
from wardhouse.sources.csv_files import LINEAGE, read_raw_csv
from wardhouse.sources.exports import export_csv, read_export
from wardhouse.sources.files import Folder
from wardhouse.sources.layouts import UnreadableFiles
from wardhouse.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    scratch_folder,
    scratch_scope,
)
from wardhouse.sources.views import register_views
from wardhouse.sources.warehouse import PublishConflict, Table, Warehouse

# All strings of up to three CSV-significant characters, plus values that CSV readers often misparse.
EDGE_CASE_STRINGS = [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in product('a ,"\\\n', repeat=length)
]
EDGE_CASE_STRINGS += ["N/A", "null", "#note", "007", "é😀\xa0", "\t"]

NOTES = Table("silver", "notes")
EVENTS = Table("silver", "events", month_column="day")
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


@pytest.fixture(params=[2**27, 7], ids=["whole", "in splits"])
def any_split_size(spark, request):
    """Run with one input split per file, then with tiny splits to simulate reading a large file."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


@pytest.mark.usefixtures("any_split_size")
def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    files = {
        "a+b [1] 100%.csv": 'id,unit.price\n\n1," N/A "\n1," N/A "\n2,""\n',
        "deeper/windows.csv": '\N{BYTE ORDER MARK}"unit.price","extra","id"\r\n"x,y",,3\r\n',
        "late header.csv": "\nid\n4",
        "header only.csv": "id,unit.price\n",
    }
    df = read_raw_csv(spark, write_files(tmp_path, files), ingested_at=load_time(1))
    assert df.columns == ["id", "unit.price", "extra", *LINEAGE]
    first_file = "a+b [1] 100%.csv"
    expected = [
        ("1", " N/A ", first_file),
        ("1", " N/A ", first_file),
        ("2", None, first_file),
    ]
    expected += [("3", "x,y", "windows.csv"), ("4", None, "late header.csv")]
    assert_rows_equal(
        df, [(key, price, None, name, load_time(1)) for key, price, name in expected]
    )


@pytest.mark.usefixtures("any_split_size")
def test_parses_line_endings_stray_quotes_and_delimiters_at_any_split_size(
    spark, tmp_path
):
    files = {
        "old.csv": 'id,v\r1,a\r2,"b\r\nc"\r',
        "stray.csv": 'id,v\n3,5" tall\n4,"x\n\ny"\n5,6"\n6,z\n',
        "windows.csv": 'id,v\r\n7,"a\r\nb"\r\n\r\n',
        "header.csv": 'id,"no\nte",v\n8,n,w\n',
        "semicolon.csv": 'v;id\n1,5|2;9\n"a;\n""b""";10\n',
        "tab.csv": "id\tv\n\t\n11\t;\n",
    }
    folder = write_files(tmp_path, files)
    (tmp_path / "pipe.csv.gz").write_bytes(gzip.compress(b'id|v\n12|"|\n"\n'))
    values = [
        "a",
        "b\r\nc",
        '5" tall',
        "x\n\ny",
        '6"',
        "z",
        "a\r\nb",
        "w",
        "1,5|2",
        'a;\n"b"',
        ";",
        "|\n",
    ]
    expected = [
        (str(key), "n" if key == 8 else None, value)
        for key, value in enumerate(values, start=1)
    ]
    df = read_raw_csv(spark, folder).drop(*LINEAGE)
    assert df.columns == ["id", "no\nte", "v"]
    assert_rows_equal(df, [*expected, (None, None, None)])


@pytest.mark.parametrize(("line_end", "delimiter"), [("\n", ","), ("\r\n", ";")])
def test_parallel_read_preserves_quoted_newlines_across_splits(
    spark, tmp_path, line_end, delimiter
):
    rng = random.Random(1)
    values = [*EDGE_CASE_STRINGS, "line\n" * 900, "windows\r\nbreak", "old\rbreak"]
    rows = [(str(i), *rng.choices(values, k=2)) for i in range(1500)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, delimiter=delimiter).writerows(
        [("id", "a", "b"), *rows]
    )
    folder = write_files(tmp_path, {"large.csv": buffer.getvalue()})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        df = read_raw_csv(spark, folder).drop(*LINEAGE)
        assert_rows_equal(df, rows)
        assert df.select(F.spark_partition_id()).distinct().count() > 10


@pytest.mark.usefixtures("any_split_size")
@pytest.mark.parametrize("record", ["1", "1,2,3", '"open,2'])
def test_read_fails_on_wrong_field_count(spark, tmp_path, record):
    folder = write_files(tmp_path, {"bad.csv": f"a,b\n1,2\n{record}\n"})
    with pytest.raises((Py4JJavaError, PySparkException), match="MALFORMED_"):
        read_raw_csv(spark, folder).collect()


@pytest.mark.parametrize("text", ["", "\n", "a,A\n1,2\n", "a,_source_file\n1,2\n"])
def test_read_rejects_missing_or_ambiguous_header(spark, tmp_path, text):
    with pytest.raises(UnreadableFiles):
        read_raw_csv(spark, write_files(tmp_path, {"bad.csv": text}))


@pytest.mark.parametrize("width", [1, 3])
def test_export_round_trips(spark, tmp_path, width):
    rows = [(value,) * width for value in [*EDGE_CASE_STRINGS, None, None, ""]]
    export_csv(
        create_local_df(spark, rows, ", ".join(f"c{i} string" for i in range(width))),
        str(tmp_path),
    )
    assert_rows_equal(
        read_export(spark, str(tmp_path)),
        [tuple(value or None for value in row) for row in rows],
    )


def test_export_overwrites_previous_export_only_on_success(spark, tmp_path):
    target = str(tmp_path)
    export_csv(spark.range(2), target)
    with pytest.raises(PySparkException):
        export_csv(
            spark.range(2).select(F.raise_error("stopped").cast("string")), target
        )
    assert_rows_equal(read_export(spark, target), [("0",), ("1",)])
    export_csv(spark.range(0), target)
    assert read_export(spark, target).columns == ["id"]
    assert read_export(spark, target).isEmpty()


def test_export_overwrite_is_visible_to_all_readers_and_preserves_unrelated_files(
    spark, tmp_path, monkeypatch
):
    target = write_files(tmp_path, {"notes.csv": "id\nmine\n"})
    export_csv(spark.range(3), target)
    export_csv(spark.range(5, 7), target)
    original_move = Folder.move

    def fail_on_new_part_files(folder: Folder, source: str, destination: str) -> None:
        if source.startswith("_exports/000003/part"):
            raise OSError("refused")
        original_move(folder, source, destination)

    monkeypatch.setattr(Folder, "move", fail_on_new_part_files)
    with pytest.raises(OSError, match="refused"):
        export_csv(spark.range(9), target)
    for df in (
        spark.read.csv(target, header=True),
        read_raw_csv(spark, target).select("id"),
    ):
        assert_rows_equal(df, [("5",), ("6",), ("mine",)])
    assert_rows_equal(read_export(spark, target), [("5",), ("6",)])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    def create_folder(purpose: str) -> Path:
        return Path(scratch_folder(spark, purpose).removeprefix("file:"))

    unscoped_folder = create_folder("outside")
    with scratch_scope():
        scoped_folders = run_for_each(
            spark, create_folder, ["first", "second"]
        ).values()
        assert all(folder.exists() for folder in scoped_folders)
    assert [folder.exists() for folder in (unscoped_folder, *scoped_folders)] == [
        True,
        False,
        False,
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        scratch_folder(cluster_session, "step")


def test_draft_publishes_atomically_with_snapshot_isolation(spark, warehouse):
    warehouse.replace(NOTES, spark.range(1))
    old_snapshot = warehouse.snapshot()
    with warehouse.change() as draft:
        draft.append(NOTES, spark.range(1))
        draft.replace(Table("bronze", "other"), draft[NOTES])
        assert list(warehouse.snapshot()) == [NOTES]
    new_snapshot = Warehouse(spark, warehouse.location).snapshot()
    assert [(table.name, df.count()) for table, df in new_snapshot.items()] == [
        ("other", 2),
        ("notes", 2),
    ]
    assert old_snapshot[NOTES].count() == 1


def test_failed_job_leaves_table_unchanged_and_its_files_unreferenced(spark, warehouse):
    warehouse.replace(NOTES, spark.range(3))
    with pytest.raises(PySparkException), warehouse.change() as draft:
        draft.replace(NOTES, spark.range(9))
        draft.append(
            NOTES, spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
        )
    assert warehouse[NOTES].count() == 3
    written = {str(path) for path in Path(warehouse.location).glob("silver/notes/*")}
    (current,) = warehouse.snapshot().folders(NOTES)
    assert (
        set(find_unreferenced_folders(warehouse, keep_versions=1))
        == written - {f"{warehouse.location}/{current}"}
        != set()
    )


def test_compaction_preserves_rows_and_leaves_appended_folders_unreferenced(
    spark, warehouse
):
    with warehouse.change() as draft:
        for _ in range(3):
            draft.append(NOTES, spark.range(2))
    compact(warehouse, NOTES)
    assert (warehouse[NOTES].count(), len(warehouse[NOTES].inputFiles())) == (6, 1)
    assert [
        len(find_unreferenced_folders(warehouse, keep_versions))
        for keep_versions in (1, 2)
    ] == [3, 0]


def test_concurrent_drafts_conflict_only_on_same_table(spark, warehouse):
    first, second, third = (warehouse.draft() for _ in range(3))
    for draft, table in ((first, NOTES), (second, EVENTS), (third, NOTES)):
        draft.replace(table, spark.range(1))
    warehouse.publish(first)
    warehouse.publish(second)
    with pytest.raises(PublishConflict, match="silver.notes"):
        warehouse.publish(third)
    assert list(warehouse.snapshot()) == [EVENTS, NOTES]


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.replace(NOTES, spark.range(1))
    with pytest.raises(ValueError, match="silver.notes holds"):
        warehouse.draft().append(NOTES, spark.range(1).toDF("other"))


def test_empty_append_leaves_no_folder(spark, warehouse):
    with warehouse.change() as draft:
        for num_rows in (0, 2, 0):
            draft.append(NOTES, spark.range(num_rows))
    assert (
        len(warehouse.snapshot().folders(NOTES))
        == len(list(Path(warehouse.location).glob("silver/notes/*")))
        == 1
    )


def test_appended_folders_are_auto_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr("wardhouse.sources.warehouse._APPENDS_PER_FOLD", 2)
    for i, num_folders in enumerate([1, 1, 2, 1, 2]):
        with warehouse.change() as draft:
            assert_rows_equal(draft.append(NOTES, spark.range(i, i + 1)), [(i,)])
        assert len(draft.folders(NOTES)) == num_folders
    assert_rows_equal(warehouse[NOTES], spark.range(5))


def test_patches_are_compacted_at_limit_and_applied_in_sql_views(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("wardhouse.sources.warehouse._MOST_PATCH_FOLDERS", 2)
    expected = {key: "first" for key in [None, *range(7)]}
    warehouse.replace(
        NOTES, create_local_df(spark, expected.items(), "key int, note string")
    )
    patches = [
        {1: "second", None: None},
        {1: None, 9: "new"},
        {None: "back"},
        dict.fromkeys([2, 3, 4]),
    ]
    for changes, num_patch_folders in zip(patches, [1, 2, 1, 0], strict=True):
        rows = [
            (key, note and {"key": key, "note": note}) for key, note in changes.items()
        ]
        with warehouse.change() as draft:
            draft.patch(
                NOTES,
                ["key"],
                create_local_df(
                    spark, rows, "key int, after struct<key: int, note: string>"
                ),
            )
        expected = {key: note for key, note in (expected | changes).items() if note}
        register_views(warehouse)
        for stored_df in (warehouse[NOTES], spark.table(str(NOTES))):
            assert_rows_equal(stored_df, expected.items())
        assert len(draft.used_folders()) == 1 + num_patch_folders


def test_read_keys_skips_files_without_matching_keys(spark, warehouse):
    warehouse.replace(
        NOTES, spark.range(80, numPartitions=8).withColumn("note", F.lit("x"))
    )
    for key_range, num_files in [(range(9, 11), 2), (range(90, 99), 0)]:
        df = warehouse.snapshot().read_keys(
            NOTES, spark.range(key_range.start, key_range.stop)
        )
        assert_rows_equal(df, [(key, "x") for key in key_range if key < 80])
        assert len(df.inputFiles()) == num_files


def test_replace_months_preserves_files_in_other_partitions(spark, warehouse):
    def make_events_df(*days):
        return create_local_df(spark, [(day,) for day in days], "day date")

    draft = warehouse.draft()
    draft.replace(EVENTS, make_events_df(date(2025, 1, 5), date(2025, 2, 5), None))
    assert to_tuples(draft.read_months(EVENTS, [None])) == [(None,)]
    draft.replace_months(EVENTS, [FEBRUARY], make_events_df(date(2025, 2, 6)))
    january_files = draft.read_months(EVENTS, [JANUARY]).inputFiles()
    draft.replace_months(EVENTS, [FEBRUARY, None], make_events_df(date(2025, 2, 7)))
    assert_rows_equal(draft[EVENTS], [(date(2025, 1, 5),), (date(2025, 2, 7),)])
    assert len(january_files) == 1
    assert draft.read_months(EVENTS, [JANUARY]).inputFiles() == january_files


def test_views_support_appended_partitioned_and_empty_tables(spark, warehouse):
    days_df = create_local_df(spark, [(JANUARY,), (FEBRUARY,)], "day date")
    with warehouse.change() as draft:
        draft.append(NOTES, days_df)
        draft.append(NOTES, days_df.withColumn("added", F.lit("x")), widen=True)
        draft.replace_months(EVENTS, [], days_df)
        draft.replace_months(Table("gold", "nothing", "day"), [], days_df.limit(0))
    register_views(warehouse)
    for table, df in warehouse.snapshot().items():
        assert_rows_equal(spark.sql(f"SELECT * FROM {table}"), df)
