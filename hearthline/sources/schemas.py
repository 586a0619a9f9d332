"""Declared schemas of the input tables and of the intermediate files passed between jobs.

Non-nullable fields must be populated in every valid row.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from hearthline.functions.replicates import REPLICATE_COLUMNS

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING, TIMESTAMP = StringType(), TimestampType()

# Wages, self-employment, interest, social security, retirement, supplemental income, public assistance.
INCOME_SOURCES = ("wagp", "semp", "intp", "ssp", "retp", "ssip", "pap")
# Food, housing, school lunch, energy and infant nutrition benefits of a resource-sharing (SPM) unit.
BENEFITS = (
    "spm_snapsub",
    "spm_caphousesub",
    "spm_schlunch",
    "spm_engval",
    "spm_wicval",
)
# An SPM unit's work, care and medical expenses. With state tax, these are all deductions except federal tax.
EXPENSES = ("spm_capwkccxpns", "spm_medxpns")
COSTS = ("spm_sttax", *EXPENSES)

SURVEY_KEY = ("serialno", "sporder")
PERSON_KEY = ("serial", "pernum")


def required(data_type: DataType, *names: str) -> list[StructField]:
    """Create non-nullable fields of the given type."""
    return [StructField(name, data_type, nullable=False) for name in names]


def optional(data_type: DataType, *names: str) -> list[StructField]:
    """Create nullable fields of the given type."""
    return [StructField(name, data_type, nullable=True) for name in names]


SURVEY_PERSON_SCHEMA = StructType(
    required(STRING, "serialno")
    + required(INT, "sporder", "st", "agep", "mar")
    + optional(INT, "marhw", "sch", "schl")
    + required(INT, "dis", "deye")
    + optional(INT, "wkhp")
    + optional(LONG, "pincp", *INCOME_SOURCES)
    + required(INT, "pwgtp", *REPLICATE_COLUMNS)
)

RELATIONSHIP_PERSON_SCHEMA = StructType(
    required(LONG, "serial")
    + required(INT, "pernum")
    + required(STRING, "cbserial")
    + required(
        INT, "famunit", "subfam", "relate", "sploc", "momloc", "poploc", "famsize"
    )
    + required(DOUBLE, "perwt")
)

POVERTY_PERSON_SCHEMA = StructType(
    required(STRING, "serialno")
    + required(INT, "sporder", "st", "puma", "age", "race", "hispanic")
    + required(DOUBLE, "wt")
    + required(LONG, "spm_id")
    + optional(
        DOUBLE,
        "spm_totval",
        "spm_resources",
        "spm_povthreshold",
        *BENEFITS,
        *COSTS,
        "spm_childcarexpns",
    )
)

SURVEY_REVISION_SCHEMA = StructType(
    required(LONG, "revision_id")
    + required(STRING, "change_kind")
    + required(TIMESTAMP, "issued_at", "received_at")
    + [
        StructField(field.name, field.dataType, nullable=field.name not in SURVEY_KEY)
        for field in SURVEY_PERSON_SCHEMA
    ]
)

SCENARIO_RESULT_SCHEMA = StructType(
    required(LONG, "serial")
    + required(INT, "unit_code")
    + required(STRING, "scenario")
    + required(INT, "st")
    + optional(DOUBLE, "combined", "aftertax_income")
    + required(TIMESTAMP, "computed_at", "received_at")
)

CURRENT_RESULT_SCHEMA = StructType(
    required(STRING, "scenario")
    + required(LONG, "taxid")
    + required(INT, "st")
    + optional(DOUBLE, "combined", "aftertax_income")
    + required(TIMESTAMP, "computed_at")
)

CSV_LINE_SCHEMA = StructType(
    required(STRING, "file_name")
    + required(LONG, "line_no")
    + required(STRING, "line_text")
)
FIXED_WIDTH_LINE_SCHEMA = StructType(
    required(LONG, "line_id") + required(STRING, "extract_name", "line_text")
)
CODEBOOK_SCHEMA = StructType(required(STRING, "extract_name", "xml_text"))
BAND_BENCHMARK_SCHEMA = StructType(
    required(LONG, "band_order") + required(INT, "benchmark_pct")
)
CONTROL_SHARE_SCHEMA = StructType(
    required(INT, "st")
    + required(STRING, "margin_name", "group_label")
    + required(DOUBLE, "target_share")
)

LINKED_PERSON_SCHEMA = StructType(
    list(
        {
            field.name: field
            for field in (
                *RELATIONSHIP_PERSON_SCHEMA,
                *POVERTY_PERSON_SCHEMA,
                *SURVEY_PERSON_SCHEMA,
            )
        }.values()
    )
)

UNIT_MEMBER_SCHEMA = StructType(
    LINKED_PERSON_SCHEMA.fields
    + required(STRING, "survey_year")
    + required(LONG, "pretax_cents", "taxid", "taxsize")
    + optional(STRING, "payer_id", "dependent_rule", "flag_18", "flag_inc")
    + optional(INT, "dependent_flag", "blind")
    + required(INT, "mom_flag", "pop_flag", "dependent_flag2", "payer", "dephh")
    + required(INT, "dsi_eligible", "eic_eligible", "ctc_eligible")
    + required(BOOLEAN, "kept")
)

# The calculator's input variables and the intermediate columns they are derived from, in file order.
TAX_UNIT_SCHEMA = StructType(
    required(LONG, "taxid")
    + optional(INT, "flpdyr", "mar_p", "widow_p")
    + optional(DOUBLE, "wt_p")
    + optional(INT, "age_head", "blind_head")
    + optional(LONG, "e00200p_working", "e00900p_working")
    + optional(
        LONG, "e00200", "e00900", "e00300", "e02400", "e01500", "ssi_ben", "tanf_ben"
    )
    + optional(DOUBLE, "f2441")
    + optional(
        LONG,
        "elderly_dependents",
        "eic_working",
        "n24",
        "nu06",
        "nu13",
        "nu1820",
        "n21",
    )
    + optional(DOUBLE, "wt")
    + optional(LONG, "xtot")
    + optional(DOUBLE, "snap_ben", "housing_ben")
    + optional(INT, "dsi")
    + optional(LONG, "unit_size")
    + optional(INT, "age_spouse", "blind_spouse")
    + optional(LONG, "e00200s", "e00900s")
    + optional(DOUBLE, "wt_s")
    + optional(
        LONG,
        "e00200_working",
        "e00900_working",
        "eic",
        "agi",
        "agi_working",
        "e00200p",
        "e00900p",
    )
    + optional(INT, "mars")
    + optional(DOUBLE, "s006")
)

CALCULATOR_INPUT_SCHEMA = StructType(required(LONG, "recid") + TAX_UNIT_SCHEMA.fields)
CALCULATOR_RESULT_SCHEMA = StructType(
    required(LONG, "recid") + optional(DOUBLE, "combined", "aftertax_income")
)
