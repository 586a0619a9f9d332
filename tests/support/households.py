"""Build synthetic person records for tests. Each dict holds a person's columns for all three source files."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

from pyspark.sql import SparkSession

from hearthline.functions.replicates import REPLICATE_COLUMNS
from hearthline.queries.tables import Tables
from hearthline.sources import schemas
from hearthline.sources.person_files import PersonFiles
from tests.support.frames import make_df, write_tables

START = datetime(2021, 3, 1, tzinfo=UTC)

# An unmarried worker who lives alone in the reporting area.
DEFAULT_ANSWERS = {
    "st": 42,
    "puma": 4203201,
    "famunit": 1,
    "subfam": 0,
    "famsize": 1,
    "sploc": 0,
    "momloc": 0,
    "poploc": 0,
    "race": 1,
    "hispanic": 0,
    "mar": 5,
    "marhw": 2,
    "sch": 1,
    "schl": 16,
    "dis": 2,
    "deye": 2,
    "wkhp": 40,
    "spm_totval": 30_000.0,
    "spm_resources": 25_000.0,
    "spm_povthreshold": 20_000.0,
}


def make_person(
    serial: int,
    pernum: int = 1,
    age: int = 40,
    income: int | None = 30_000,
    weight: int = 10,
    **other,
) -> dict:
    """Build a person with default answers. ``pernum`` 1 is the householder; negative income is a self-employment loss."""
    ids = {
        "serial": serial,
        "serialno": f"2018HU{serial:07d}",
        "cbserial": f"201801{serial:07d}",
        "spm_id": serial,
    }
    roster_fields = {
        "pernum": pernum,
        "sporder": pernum,
        "relate": 1 if pernum == 1 else 3,
    }
    earnings = {
        "pincp": income,
        "wagp": income and max(income, 0),
        "semp": income and min(income, 0),
    }
    weights = dict.fromkeys(("perwt", "wt", "pwgtp", *REPLICATE_COLUMNS), weight)
    return (
        DEFAULT_ANSWERS
        | ids
        | roster_fields
        | {"age": age, "agep": age}
        | earnings
        | weights
        | other
    )


def make_weighted_persons(count: int) -> list[dict]:
    """Build single-person households. Replicate weights are random so they cannot compress below 80 bytes per row."""
    random = Random(0)
    return [
        make_person(n, **{name: random.randrange(1000) for name in REPLICATE_COLUMNS})
        for n in range(1, count + 1)
    ]


def result(
    taxid: int,
    combined: float | None,
    scenario: str = "baseline",
    hour: float = 0,
    delay: float = 0,
    **other,
) -> dict:
    """Build a tax calculator result computed ``hour`` hours after ``START`` and received ``delay`` hours later."""
    tax_unit = {"serial": taxid // 100_000, "unit_code": taxid % 100_000, "st": 42}
    timestamps = {
        "computed_at": START + timedelta(hours=hour),
        "received_at": START + timedelta(hours=hour + delay),
    }
    return (
        tax_unit
        | timestamps
        | {"scenario": scenario, "combined": combined, "aftertax_income": 0.0}
        | other
    )


def make_revision(
    revision_id: int,
    row: dict,
    change_kind: str = "upsert",
    hour: float = 0,
    arrival: float = 0,
) -> dict:
    """Build a revision issued ``hour`` and received ``arrival`` hours after ``START``. Deletes carry only the key."""
    payload = (
        row
        if change_kind == "upsert"
        else {name: row[name] for name in schemas.SURVEY_KEY}
    )
    timestamps = {
        "issued_at": START + timedelta(hours=hour),
        "received_at": START + timedelta(hours=arrival),
    }
    return (
        payload | timestamps | {"revision_id": revision_id, "change_kind": change_kind}
    )


def make_person_files(spark: SparkSession, persons: Iterable[dict]) -> PersonFiles:
    persons = list(persons)
    person_schemas = (
        schemas.SURVEY_PERSON_SCHEMA,
        schemas.RELATIONSHIP_PERSON_SCHEMA,
        schemas.POVERTY_PERSON_SCHEMA,
    )
    return PersonFiles(*(make_df(spark, persons, schema) for schema in person_schemas))


def write_person_tables(
    spark: SparkSession, output_dir: Path, persons: list[dict], **overrides: list[dict]
) -> Tables:
    """Write ``persons`` to all three person tables. ``overrides`` sets the rows of individual tables by name."""
    tables = (
        dict.fromkeys(("acs_person", "ipums_person", "spm_person"), persons) | overrides
    )
    return Tables(spark, write_tables(output_dir, **tables))
