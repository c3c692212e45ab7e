"""Tests for reading and writing files. The malformed files used here are synthetic."""

import io
import random
import shutil
import tracemalloc
import zipfile
import zlib

import pytest

from graftline.errors import ConcurrentWriteError, LayoutError
from graftline.plans import labs, registry
from graftline.sources import scratch, site_files
from graftline.sources.csv_export import read_export, write_export
from graftline.sources.documents import extract_text
from graftline.sources.folders import FILE_SCHEMA, read_folder, write_folder
from graftline.sources.store import open_store
from graftline.sources.workbooks import convert_sheets_to_csv
from tests.compare import collect_sorted_tuples
from tests.odd_rows import REGISTRY_HEADER
from tests.pdf_files import pdf

parametrize_split_size = pytest.mark.parametrize("split_bytes", ["128m", "5"])


@pytest.fixture
def read_text(spark, tmp_path, configured, monkeypatch, split_bytes):
    """Return a function that reads texts as export part files at the given split size into ``(row_no, *cells)``."""

    def materialize_with_split_size(lines_df):
        with configured(
            {
                "spark.sql.files.maxPartitionBytes": split_bytes,
                "spark.sql.files.maxPartitionNum": "4",
            }
        ):
            return scratch.materialize(lines_df)

    monkeypatch.setattr(
        "graftline.sources.csv_export.materialize", materialize_with_split_size
    )

    def read(*texts):
        for index, text in enumerate(texts):
            (tmp_path / f"{index}.csv").write_bytes(text.encode())
        return sorted(
            (row[-1], *row[:-1])
            for row in collect_sorted_tuples(read_export(spark, str(tmp_path)))
        )

    return read


def test_export_round_trip_preserves_cells_and_order(
    spark, frame, tmp_path, many_partitions, configured
):
    rng = random.Random(2)

    def random_cell():
        return "".join(rng.choices('a,"\r\n \\#\t\xe9', k=rng.randrange(5))) or None

    records = [(random_cell(), random_cell()) for _ in range(900)]
    df = frame(
        "a STRING, b STRING, row_no BIGINT",
        *((*row, 5 * index) for index, row in enumerate(records)),
    )
    write_export(df.repartition(3), str(tmp_path / "export"), records_per_part=60)
    assert len(list(tmp_path.glob("export/*.csv"))) >= 15
    with configured({"spark.sql.files.maxPartitionBytes": "500"}):
        actual = collect_sorted_tuples(
            read_export(spark, str(tmp_path / "export")), "row_no", "a", "b"
        )
    assert actual == [(row_no, *row) for row_no, row in enumerate(records, 1)]


def test_record_order_is_preserved_when_files_are_split_and_packed(
    spark, tmp_path, configured
):
    for part, numbers in {
        9: range(1, 3000),
        10: range(3000, 3005),
        11: range(3005, 3100),
    }.items():
        (tmp_path / f"part{part}.csv").write_text(
            "n\n" + "".join(f"{number}\n" for number in numbers)
        )
    with configured(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    ):
        export_df = read_export(spark, str(tmp_path))
    assert collect_sorted_tuples(export_df, "row_no", "n") == [
        (number, str(number)) for number in range(1, 3100)
    ]


@parametrize_split_size
def test_csv_parsing_is_independent_of_split_size(read_text):
    parts = {
        'a,b\n1,5" graft\n2,x\n': [("1", '5" graft'), ("2", "x")],
        "\na,b\n1,x\n": [("1", "x")],
        "a,b\n1,x\r\n2,y\n3,z\r\n": [("1", "x"), ("2", "y"), ("3", "z")],
        "a,b\r\n1,x\n2,y\r\n": [("1", "x"), ("2", "y")],
        'a,b\r\n1,"x\r\ny"\r\n2,z\r\n': [("1", "x\r\ny"), ("2", "z")],
        "a,b\n": [],
        '\ufeff"a",b\r\n"1,\n\n1,1"\r\n\r\n6" x,"""\n"\n"q"r': [
            ("1,\n\n1,1", None),
            ('6" x', '"\n'),
            ("qr", None),
        ],
    }
    records = [record for part_records in parts.values() for record in part_records]
    assert read_text(*parts) == [
        (row_no, *record) for row_no, record in enumerate(records, 1)
    ]


@parametrize_split_size
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("a,b\n1,2,3\n", "more cells"),
        ("b,a\n1,2\n", "header"),
        ('a,b\n1,"x\n2,y\n3,z\n', "never closed"),
        ('a,b\n1,"x\n2,y\n3,"z"\n', "never closed"),
    ],
)
def test_malformed_csv_raises_instead_of_misaligning_cells(read_text, text, complaint):
    with pytest.raises(Exception, match=complaint):
        read_text(text, "a,b\n1,2\n")


def test_blank_and_duplicate_headers_do_not_shadow_other_columns(spark, tmp_path):
    (tmp_path / "export.csv").write_text(',a,"b.c,\nd",a,row_no\n0,1,2,3,4\n')
    assert collect_sorted_tuples(
        read_export(spark, str(tmp_path / "export.csv")), "row_no", "a", "`b.c,\nd`"
    ) == [(1, "1", "2")]


def test_empty_export_raises_layout_error(spark, tmp_path):
    (tmp_path / "export.csv").touch()
    with pytest.raises(LayoutError, match="empty"):
        read_export(spark, str(tmp_path))


def test_read_folder_returns_each_file_once(spark, frame, tmp_path):
    top_level_pdfs = {
        "a.pdf": b"1",
        "B c.PDF": b"2",
        "_d.pdf": b"3",
        ".e.pdf": b"4",
        "f.pdf": b"",
    }
    top_level_pdfs |= {
        "_g=1.pdf": b"5",
        "9:30.pdf": b"6",
        "M\xfcller.pdf": b"a",
        "two\nlines.pdf": b"b",
    }
    top_level_pdfs |= {"?*{a+b}\\%41#.pdf": b"c"}
    other_files = {
        "h.pdf.bak": b"7",
        "old/i.pdf": b"8",
        "_old/j.pdf": b"9",
        "year=1/k.pdf": b"",
        "l.gz": b"0",
    }
    folder = str(tmp_path / "charts 100%")
    write_folder(frame(FILE_SCHEMA, *(top_level_pdfs | other_files).items()), folder)
    assert collect_sorted_tuples(read_folder(spark, folder, ".pdf")) == sorted(
        top_level_pdfs.items()
    )
    assert collect_sorted_tuples(read_folder(spark, folder, recursive=True)) == sorted(
        (top_level_pdfs | other_files).items()
    )


def test_write_folder_rejects_path_traversal_and_existing_folder(frame, tmp_path):
    with pytest.raises(Exception, match="within the folder"):
        write_folder(frame(FILE_SCHEMA, ("../escaped", b"")), str(tmp_path / "new"))
    assert not (tmp_path / "escaped").exists()
    with pytest.raises(FileExistsError):
        write_folder(frame(FILE_SCHEMA), str(tmp_path))


def test_extract_text_accepts_custom_decoder(frame):
    files_df = frame(FILE_SCHEMA, ("a", b"1\f2"), ("b", b"\xff"))
    texts_df = extract_text(files_df, lambda content: content.decode().split("\f"))
    assert collect_sorted_tuples(texts_df, "source_file", "readable", "chart_text") == [
        ("a", True, "1\n2"),
        ("b", False, None),
    ]


def test_converts_workbook_sheets_to_csv(frame):
    parts = {
        "workbook.xml": '<workbookPr date1904="1"/><sheet name="One" r:id="a"/><sheet name="Two" r:id="b"/>',
        "_rels/workbook.xml.rels": '<Relationship Id="a" Target="1.xml"/><Relationship Id="b" Target="/xl/2.xml"/>',
        "sharedStrings.xml": "<si><r><t>a,</t></r><r><t>_x000D_b</t></r><rPh><t>sound</t></rPh></si>",
        "styles.xml": '<numFmt numFmtId="164" formatCode="d/m/yy"/><numFmt numFmtId="165" formatCode="[Red]0"/>'
        '<cellXfs><xf numFmtId="165"/><xf numFmtId="164"/></cellXfs>',
        "1.xml": '<row><c t="s"><v>0</v></c><c r="C1" s="1"><v>1.5</v></c>'
        '<c s="0"><f>3+4</f><v>7</v></c><c r="AA1"/></row>',
        "2.xml": '<row/><row><c t="e"><v>#N/A</v></c><c t="inlineStr"><is><t>007</t></is></c></row>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, body in parts.items():
            archive.writestr(
                f"xl/{name}",
                f'<part xmlns="urn:main" xmlns:r="urn:links">{body}</part>',
            )
    sheets_df = convert_sheets_to_csv(
        frame(FILE_SCHEMA, ("a.xlsx", buffer.getvalue()), ("b.xlsx", b"PK"))
    )
    expected = {
        "a.xlsx#One": '"a,\rb",,1904-01-02 12:00:00,7\r\n',
        "a.xlsx#Two": ",007\r\n",
        "b.xlsx": None,
    }
    assert dict(collect_sorted_tuples(sheets_df, "file_name", "csv_text")) == expected
    reasons = dict(
        collect_sorted_tuples(
            site_files.get_quarantined_records(registry.site_records(sheets_df)),
            "file_name",
            "reason",
        )
    )
    assert reasons["b.xlsx"] == "unreadable_file: BadZipFile: File is not a zip file"


def test_invalid_site_files_and_records_are_quarantined_with_reason(frame):
    overlong_record = "," * 14
    texts = [
        "",
        None,
        "PAT_MRN_ID\n1",
        *(
            REGISTRY_HEADER + suffix
            for suffix in (",SEX\n1", "", f"\n1\n{overlong_record}")
        ),
    ]
    files_df = frame("file_name STRING, csv_text STRING", *zip("abcdef", texts))
    assert collect_sorted_tuples(
        site_files.get_quarantined_records(registry.site_records(files_df))
    ) == [
        ("a", None, "empty_file", None),
        ("b", None, "unreadable_file", None),
        ("c", None, "absent_column", None),
        ("d", None, "repeated_heading", None),
        ("f", 2, "overlong_record", overlong_record),
    ]
    reasons = dict(
        collect_sorted_tuples(
            site_files.get_quarantined_records(labs.parse_site_records(files_df)),
            "file_name",
            "reason",
        )
    )
    assert (reasons["c"], reasons["d"]) == ("no_usable_pair", "no_patient_column")


def test_store_exposes_only_published_versions_and_retains_history(
    spark, frame, tmp_path
):
    folder = str(tmp_path / "store")
    store = open_store(spark, folder)
    for version in range(1, 7):
        store = store.append(numbers=frame("n INT", (version,)))
        assert open_store(spark, folder).version == version - 1
        store = store.publish(last=version)
    store.replace(numbers=frame("n INT", (0,)))

    shutil.copytree(folder, tmp_path / "copy")
    latest = open_store(spark, str(tmp_path / "copy"))
    assert (latest.version, latest.notes, latest["numbers"].count()) == (
        6,
        {"last": 6},
        6,
    )
    assert all("/copy/" in path for path in latest.paths("numbers"))
    assert collect_sorted_tuples(open_store(spark, folder, version=2)["numbers"]) == [
        (1,),
        (2,),
    ]


def test_store_rejects_stale_writer_and_schema_mismatch(spark, frame, tmp_path):
    first, second = (
        open_store(spark, str(tmp_path)).replace(numbers=frame("n INT", (n,)))
        for n in (1, 2)
    )
    first.publish()
    with pytest.raises(ConcurrentWriteError):
        second.publish()
    with pytest.raises(ValueError, match="Cannot append"):
        first.append(numbers=frame("n STRING"))
    assert collect_sorted_tuples(open_store(spark, str(tmp_path))["numbers"]) == [(1,)]


class SessionStub:
    def __init__(self, master, settings):
        self.conf, self.sparkContext, self.master = settings, self, master
        self.getCheckpointDir = lambda: None


def test_shared_folder_never_falls_back_to_local_path_on_cluster():
    assert (
        scratch.shared_folder(
            SessionStub("yarn", {"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    assert scratch.shared_folder(SessionStub("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SessionStub("yarn", {}))
