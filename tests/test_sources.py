from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from hearthline.errors import SchemaError
from hearthline.sources.codebook import parse_codebooks, scan_codebooks
from hearthline.sources.poverty_extract import load_state, store_poverty_extract
from hearthline.sources.survey_csv import CsvText, parse_survey_csv
from hearthline.sources.tables import read_table, scan_csv, write_csv
from tests.support.frames import assert_same_rows, make_df, settings, to_sorted_tuples
from tests.support.households import make_person, write_person_tables

# All file contents in this module are synthetic, and some are intentionally malformed.


@pytest.fixture
def declared(spark) -> StructType:
    return StructType.fromDDL("id BIGINT NOT NULL, name STRING, amount DOUBLE")


def write_text(path: Path, text: str) -> str:
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_csv_round_trip_preserves_nulls_spaces_quotes_and_cents(
    spark, tmp_path, declared
):
    df = make_df(
        spark,
        [
            (1, ' a, "b" ', -0.01),
            (2, None, None),
            (3, "", 1e10 + 0.25),
            (2**62, "é\\", 0.0),
        ],
        declared,
    )
    write_csv(df, str(tmp_path / "rows.csv"))
    assert to_sorted_tuples(
        read_table(spark, str(tmp_path / "rows.csv"), declared)
    ) == to_sorted_tuples(df)
    assert "2,NA,NA" in "".join(
        part_file.read_text() for part_file in tmp_path.glob("rows.csv/*.csv")
    )


@pytest.mark.parametrize("case_sensitive", ["true", "false"])
def test_csv_columns_are_resolved_by_name(spark, tmp_path, declared, case_sensitive):
    path = write_text(
        tmp_path / "a.csv", "AMOUNT,extra,Name,ID\nNA,x,a,1\n,y,b,2\n1.5,z,NA,3\n"
    )
    with settings(spark, {"spark.sql.caseSensitive": case_sensitive}):
        assert sorted(scan_csv(spark, path, declared).collect()) == [
            (1, "a", None),
            (2, "b", None),
            (3, None, 1.5),
        ]
    assert dict(scan_csv(spark, path).dtypes) == {
        "AMOUNT": "double",
        "extra": "string",
        "Name": "string",
        "ID": "int",
    }


def test_csv_read_fails_on_missing_column_or_malformed_value(spark, tmp_path, declared):
    with pytest.raises(SchemaError, match="amount"):
        scan_csv(spark, write_text(tmp_path / "a.csv", "id,name\n1,a\n"), declared)
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        scan_csv(
            spark,
            write_text(tmp_path / "b.csv", "id,name,amount\n1,a,much\n"),
            declared,
        ).collect()


def test_parquet_read_validates_schema_and_widens_types(spark, tmp_path, declared):
    def write_and_read(file_name, **columns):
        pq.write_table(pa.table(columns), tmp_path / file_name)
        return read_table(spark, str(tmp_path / file_name), declared)

    widened_df = write_and_read(
        "narrow", extra=[0], amount=[2], NAME=["a"], id=pa.array([1], pa.int32())
    )
    assert widened_df.dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("amount", "double"),
    ]
    with pytest.raises(SchemaError, match="lacks the columns name"):
        write_and_read("short", id=[1], amount=[2.0])
    with pytest.raises(SchemaError, match="id is double"):
        write_and_read("lossy", id=[1.5], name=["a"], amount=[2.0])


def test_write_csv_does_not_overwrite_existing_directory(spark, tmp_path):
    existing_file = Path(write_text(tmp_path / "notes.txt", "keep me"))
    with pytest.raises(Exception, match="already exists"):
        write_csv(spark.range(1), str(tmp_path))
    assert existing_file.read_text() == "keep me"


def test_raw_csv_parsing_uses_per_file_headers_across_splits(spark, tmp_path):
    write_text(
        tmp_path / "long.csv",
        "id,name\n" + "".join(f"{row_id},n{row_id}\n" for row_id in range(300)),
    )
    write_text(
        tmp_path / "other.csv",
        '"Note","ID"\r\n"a, ""b""", +1000 \r\n\r\n"Note","ID"\r\nx,1.0\r\nx,NA\r\nx\r\n',
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        csv_text = CsvText.from_files(spark, str(tmp_path))
        lines = parse_survey_csv(
            csv_text, StructType.fromDDL("id INT NOT NULL, name STRING")
        ).collect()
    valid_records = sorted(line.record for line in lines if line.status == "ok")
    assert valid_records == [*((n, f"n{n}") for n in range(300)), (1000, None)]
    assert {line.line_text: line.status for line in lines if line.record is None} == {
        "x,1.0": "bad_number",
        "x,NA": "missing_value",
        "x": "bad_field_count",
    }


def test_parses_column_layout_from_codebook_files(spark, tmp_path):
    write_text(
        tmp_path / "wave.xml",
        """<?xml version="1.0" encoding="UTF-8"?>
        <codeBook><fileDscr><labl>Not a variable</labl></fileDscr><dataDscr>
          <var dcml='2' name='Perwt'><labl>&#201;tat &amp; <![CDATA[<b>]]> </labl><location width="5" StartPos="3"/>
            <catgry missing="Y"><labl>Ten</labl><catValu> 010 </catValu></catgry>
            <!-- no title of its own below -->
            <catgry><catValu>9</catValu><labl>007</labl></catgry></var>
          <var name="BARE"><location StartPos="1" width="2"/></var>
          <var name="BLANK"><location StartPos="8" width="1"/><labl> </labl></var>
          <var name="EMPTY"><location StartPos="9" width="1"/><labl/></var>
        </dataDscr></codeBook>""",
    )
    assert sorted(parse_codebooks(scan_codebooks(spark, str(tmp_path))).collect()) == [
        ("wave", "BARE", 1, 2, 0, None, {}),
        ("wave", "BLANK", 8, 1, 0, "", {}),
        ("wave", "EMPTY", 9, 1, 0, "", {}),
        ("wave", "Perwt", 3, 5, 2, "État & <b>", {9: "007", 10: "Ten"}),
    ]


def test_loads_poverty_extract_state_partition_from_parquet_and_csv(spark, tmp_path):
    serialnos = ["2018hu0000001", " 2018HU0000002 ", "NA", "", '#"a",b']
    rows = [
        make_person(n, serialno=serialno, spm_totval=-0.01, spm_resources=None)
        for n, serialno in enumerate(serialnos)
    ]
    tables = write_person_tables(
        spark, tmp_path / "in", [*rows, rows[0], make_person(9, st=1)]
    )
    store_dir = str(tmp_path / "store")
    store_poverty_extract(spark, tables.path("spm_person"), store_dir)
    for file_format in ("parquet", "csv"):
        state_df = load_state(spark, store_dir, 42, file_format)
        assert_same_rows(state_df, tables.files.poverty.where("st = 42").distinct())
        assert all("st=42" in path for path in state_df.inputFiles())
        assert load_state(spark, store_dir, 7, file_format).isEmpty()
