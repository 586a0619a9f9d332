"""Test catalog queries on small synthetic datasets against hand-computed results."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from decimal import Decimal

import pytest

from hearthline.plans.drift_report import VARIABLES, compute_unit_drift
from hearthline.queries.catalog import all_queries
from hearthline.sources.schemas import TAX_UNIT_SCHEMA
from tests.support.frames import assert_same_rows, make_df
from tests.support.households import make_person, result, write_person_tables


@dataclass(frozen=True)
class Example:
    """A query test case. ``expected`` holds the result rows after filtering by ``where`` and selecting ``columns``."""

    persons: list[dict]
    expected: list[tuple]
    tables: dict[str, list[dict]] = field(default_factory=dict)
    columns: str = "*"
    where: str = "true"


def make_weighted_person(
    weight: float, serial: int, pernum: int = 1, **overrides
) -> dict:
    """Build a person with the given weight in the relationship and poverty files. Survey weights keep their default of 10."""
    return make_person(serial, pernum, perwt=weight, wt=weight, **overrides)


def results(**taxes_by_scenario: dict[int, float]) -> dict[str, list[dict]]:
    """Build the ``scenario_result`` table, assigning each household's tax to its first tax unit."""
    tax_rows = [
        (scenario, *household_tax)
        for scenario, taxes in taxes_by_scenario.items()
        for household_tax in taxes.items()
    ]
    return {
        "scenario_result": [
            result(serial * 100_000 + 100, tax, scenario)
            for scenario, serial, tax in tax_rows
        ]
    }


# The poverty threshold is 20,000. Baseline resources are 18,000 for a parent and child, 9,000 for a senior and 25,000 for a worker.
# A fourth adult has a null threshold. The reform gives the family 3,000 and the senior 2,000, and takes 1,000 from the worker.
# The first replicate weight of the senior is 30, and all other survey weights are 10.
POVERTY_PERSONS = [
    make_weighted_person(10.1, 1, spm_totval=19_000.0, spm_resources=18_500.0),
    make_weighted_person(
        20.3, 1, 2, age=8, income=None, spm_totval=19_000.0, spm_resources=18_500.0
    ),
    make_weighted_person(
        30.7, 2, age=70, race=2, spm_totval=9_000.0, spm_resources=21_000.0, pwgtp1=30
    ),
    make_weighted_person(33.3, 3, race=2),
    make_weighted_person(5.6, 4, spm_povthreshold=None),
]
TAX_RESULTS = results(
    baseline={1: 1000.0, 2: 0.0, 3: 5000.0},
    reform_a={1: -2000.0, 2: -2000.0, 3: 6000.0},
)

# A 3 percent local tax leaves household 1 exactly at the poverty threshold and household 4 one cent below it.
# Household 2 has negative income, so the tax reduces its loss.
NEAR_POVERTY_PERSONS = [
    make_weighted_person(30, 1, spm_totval=21_000.0),
    make_weighted_person(10, 2, spm_totval=-1000.0, spm_snapsub=20_990.0),
    make_weighted_person(40, 3, spm_povthreshold=None),
    make_weighted_person(20, 4, spm_totval=21_000.0),
]
NEAR_POVERTY_TAX_RESULTS = results(
    baseline={1: 370.0, 4: 370.01}, reform_a={1: 5000.0, 4: -5000.0}
)

# Person 1 is the child of 2, whose partner is 3. Persons 4 and 5 list each other as mother, and 6 has a dangling spouse pointer.
RELATIVES = [
    make_person(1, 1, age=10, income=None, momloc=2, poploc=2),
    make_person(1, 2, age=35, income=700, sploc=3),
    make_person(1, 3, age=36, famunit=2, poploc=3),
    make_person(1, 4, age=50, momloc=5),
    make_person(1, 5, age=51, momloc=4),
    make_person(1, 6, age=60, sploc=9),
]

# A couple with a child, a lodger, and a child in a single-person family unit. The couple's child is in another SPM unit.
HOUSEHOLD = [
    make_weighted_person(1.1, 1, 1, mar=1, sploc=3),
    make_weighted_person(2.2, 1, 2, age=5, income=None, spm_id=2),
    make_weighted_person(3.3, 1, 3, mar=1, sploc=1, income=10_000),
    make_weighted_person(4.4, 1, 4),
    make_weighted_person(5.5, 1, 5, age=12, income=None, famunit=2),
]

# Household 2 is duplicated, 3 has no poverty row, and 4 lives in group quarters.
SURVEY_PERSONS = [
    make_person(1),
    make_person(2, weight=25),
    make_person(2, weight=25),
    make_person(3, weight=15),
]
TABLES_WITH_MISSING_ROWS = {
    "acs_person": [*SURVEY_PERSONS, make_person(4, serialno="2018GQ0000004")],
    "spm_person": SURVEY_PERSONS[:2],
}

SINGLE_DIGIT_VARIABLES = (
    "PERNUM FAMUNIT SUBFAM RELATE SPLOC MOMLOC POPLOC FAMSIZE".split()
)
CODEBOOK = (
    '<codeBook><dataDscr><var name="SERIAL"><location StartPos="1" width="14"/></var>'
    '<var name="CBSERIAL"><location StartPos="15" width="13"/></var>'
    '<var name="PERWT" dcml="2"><location StartPos="36" width="4"/></var>'
    + "".join(
        f'<var name="{name}"><location StartPos="{28 + n}" width="1"/></var>'
        for n, name in enumerate(SINGLE_DIGIT_VARIABLES)
    )
    + '<var name="SEX"><location StartPos="40" width="2"/><catgry><catValu>01</catValu><labl>Male</labl></catgry></var>'
    "</dataDscr></codeBook>"
)
FIXED_WIDTH_LINES = [
    ("known", "0000000000000720190100000071101000110 1 1"),
    ("known", "             72019010000007110100011010 1"),
    ("known", "10000000000000201901000000711010001203001"),
    ("known", "09999999999999201901000000711010001  7002"),
    ("other", "00000000000007201901000000711010001101001"),
]
EXTRACTS = {
    "codebook": [{"extract_name": "known", "xml_text": CODEBOOK}],
    "ipums_line": [
        {"line_id": n, "extract_name": name, "line_text": text}
        for n, (name, text) in enumerate(FIXED_WIDTH_LINES)
    ],
}
CSV_LINES = ['Id,"share",note,unused', "1,2,NA,", '-2,0.5,"a,b",NA', "too,few"]

EXAMPLES = {
    "poverty_rates": Example(
        POVERTY_PERSONS,
        [
            ("baseline", "all", 5, 100.0, 0.611, 0.307, 0.056),
            ("baseline", "Adult", 3, 49.0, 10.1 / 49, 0.0, 5.6 / 49),
            ("baseline", "Black (Non-Hispanic)", 2, 64.0, 30.7 / 64, 30.7 / 64, 0.0),
            ("reform_a", "all", 5, 100.0, 0.307, 0.0, 0.056),
            ("reform_a", "Adult", 3, 49.0, 0.0, 0.0, 5.6 / 49),
            ("reform_a", "Black (Non-Hispanic)", 2, 64.0, 30.7 / 64, 0.0, 0.0),
        ],
        TAX_RESULTS,
        "scenario group_label n_persons population poverty_rate deep_rate unknown_rate",
        "group_label IN ('all', 'Adult', 'Black (Non-Hispanic)')",
    ),
    "poverty_gap_by_state": Example(
        POVERTY_PERSONS,
        [
            ("baseline", 42, 4, 45.9, 368_100.0, 368_100 / 45.9, 1_550_400.0),
            ("reform_a", 42, 4, 30.7, 276_300.0, 9000.0, 1_624_100.0),
        ],
        TAX_RESULTS,
    ),
    # Tax on a family with a poverty threshold is capped at its surplus. Net of surpluses, the gaps are 201,600 and 127,900.
    # The fourth adult, whose weighted cash income is 168,000, has to cover the remainder.
    "gap_closing_tax_rate": Example(
        POVERTY_PERSONS,
        [
            ("baseline", 42, 368_100.0, None, None, None, None),
            (
                "reform_a",
                42,
                276_300.0,
                7614,
                1_732_100 * 0.7614,
                127_900 + 1_564_100 * 0.7614,
                79.2,
            ),
        ],
        TAX_RESULTS,
    ),
    "report_from_saved_build": Example(
        [*POVERTY_PERSONS, make_weighted_person(25.0, 3, 2, age=25, sch=2)],
        [
            ("baseline", 42, 6, 4, 3, 61.1 / 125, 30.7 / 125, 368_100.0, 119.4 / 125),
            ("reform_a", 42, 6, 4, 3, 30.7 / 125, 0.0, 276_300.0, 119.4 / 125),
        ],
        TAX_RESULTS,
    ),
    "reform_cost": Example(
        POVERTY_PERSONS,
        [
            ("1", 2, 166_500.0, 138_400.0, 28_100.0),
            ("4", 1, 10_100.0, -20_200.0, 30_300.0),
            ("all", 3, 176_600.0, 118_200.0, 58_400.0),
        ],
        TAX_RESULTS,
        "filing_status n_units base_revenue reform_revenue cost",
        "state = 'all'",
    ),
    "reform_target_efficiency": Example(
        POVERTY_PERSONS,
        [("reform_a", 42, 2, 107_000.0, 1.0, 91_800 / 107_000)],
        TAX_RESULTS,
    ),
    "top_areas_child_poverty_drop": Example(
        POVERTY_PERSONS,
        [("reform_a", 42, 1, 4203201, 20.3, 20.3, 1.0, 0.0)],
        TAX_RESULTS,
    ),
    "resource_to_need_bands": Example(
        POVERTY_PERSONS,
        [
            ("Adult", 50, 10.1 / 43.4),
            ("Adult", 100, 33.3 / 43.4),
            ("Child", 50, 1.0),
            ("Senior", 0, 1.0),
        ],
        TAX_RESULTS,
        "age_recode from_percent share",
        "scenario = 'baseline'",
    ),
    "published_poverty_agreement": Example(
        POVERTY_PERSONS,
        [
            (
                42,
                "2018",
                4,
                30.4 / 94.4,
                61.1 / 94.4,
                63.7 / 94.4,
                (30.4 * 500 + 30.7 * 12_000) / 94.4,
            )
        ],
        TAX_RESULTS,
    ),
    # With the senior weighted 30, 40 and 90 in three replicates, the 0.975 quantile has rank 78.025.
    "replicate_interval_by_race": Example(
        [
            *POVERTY_PERSONS[:2],
            POVERTY_PERSONS[2] | {"pwgtp2": 40, "pwgtp3": 90},
            *POVERTY_PERSONS[3:],
        ],
        [
            ("Black (Non-Hispanic)", 0.5, (77 * 0.5 + 2.45) / 80, 0.75125),
            ("White (Non-Hispanic)", 2 / 3, 2 / 3, 2 / 3),
        ],
        TAX_RESULTS,
    ),
    "area_poverty_standard_errors": Example(
        POVERTY_PERSONS,
        [(4203201, 5, 0.6, (5 / 7 - 0.6) / 20**0.5, 1.645 * (5 / 7 - 0.6) / 20**0.5)],
        TAX_RESULTS,
    ),
    "group_poverty_standard_errors": Example(
        [POVERTY_PERSONS[2], POVERTY_PERSONS[3] | {"age": 80}],
        [
            (scenario, "Senior", 2, 0.5, 0.25 / 20**0.5)
            for scenario in ("baseline", "reform_a")
        ],
        TAX_RESULTS,
        "scenario age_recode n_persons poverty_rate std_error",
    ),
    "reform_effect_significance": Example(
        POVERTY_PERSONS,
        [("reform_a", 42, -0.4, (0.4 - 2 / 7) / 20**0.5, True)],
        TAX_RESULTS,
    ),
    "child_benefit_to_halve_poverty": Example(
        [
            make_weighted_person(10.1, n, age=5, spm_resources=20_000.0 - 1000 * n)
            for n in range(1, 7)
        ],
        [(42, 60.6, 3000, 30.3, 181_800.0)],
    ),
    "resource_inequality": Example(
        [make_weighted_person(10.1, n, spm_totval=20_000.0 * n) for n in range(1, 7)],
        [("baseline", 42, 6, round(70 / 252, 9), 1.0, 3.0, 6.0)],
        results(baseline={1: 0.0}),
    ),
    "winners_losers_by_decile": Example(
        [make_weighted_person(10.2, n, income=1000 * n) for n in range(1, 11)],
        [
            ("reform_a", n, 1, 1000 * n, 1000 * n, n - 5.0, float(n < 5), float(n > 5))
            for n in range(1, 11)
        ],
        results(
            baseline=dict.fromkeys(range(1, 11), 5.0),
            reform_a={n: float(n) for n in range(1, 11)},
        ),
    ),
    "benefit_poverty_impact": Example(
        [
            make_weighted_person(1.1, 1, spm_resources=20_000.0, spm_snapsub=0.01),
            make_weighted_person(3.3, 2, spm_resources=19_000.0, spm_medxpns=1000.0),
        ],
        [
            ("spm_medxpns", "Adult", 0.75, 0.0, 0.0, 3.3),
            ("spm_snapsub", "Adult", 0.75, 1.0, 1.1, 0.0),
        ],
        where="lifted + pushed > 0",
    ),
    "uncorrected_poverty_share": Example(
        POVERTY_PERSONS[:3],
        [("not_poor", 2, 30.4, 30.4 / 61.1), ("poor", 1, 30.7, 30.7 / 61.1)],
        {
            "scenario_result": [
                result(taxid, 0.0, "reform_b", aftertax_income=12_000.0)
                for taxid in (100100, 200100)
            ]
        },
    ),
    "uncorrected_subsidy_profile": Example(
        [
            make_weighted_person(1.1, 1, spm_totval=4000.0, spm_caphousesub=4800.0),
            make_weighted_person(3.3, 2, spm_caphousesub=1200.0),
        ],
        [(1, 0.25, 175.0, 23_500.0), (5, 0.75, 175.0, 23_500.0)],
        columns="band_order share monthly_subsidy mean_income",
    ),
    "local_tax_sweep": Example(
        NEAR_POVERTY_PERSONS,
        [
            (42, 0, 1, 0.1, 0.0),
            (42, 1, 0, 0.0, 0.0),
            (42, 3, 1, 0.2, 20.0),
            (42, 4, 2, 0.5, 50.0),
        ],
        NEAR_POVERTY_TAX_RESULTS,
        where="tax_pct IN (0, 1, 3, 4)",
    ),
    "compare_baseline_reform": Example(
        NEAR_POVERTY_PERSONS,
        [(1, 20_000.0, 0), (2, 20_020.0, 0), (3, 29_100.0, None), (4, 19_999.99, 1)],
        NEAR_POVERTY_TAX_RESULTS,
        "serial local_base_resources local_reform_pov",
    ),
    "spm_unit_summary": Example(
        POVERTY_PERSONS,
        [
            (1, 2, 30.4, 20_000.0, 18_500.0, 18_000.0, 21_000.0, 21_000.0),
            (2, 1, 30.7, 20_000.0, 21_000.0, 9000.0, 11_000.0, 21_000.0),
            (3, 1, 33.3, 20_000.0, 25_000.0, 25_000.0, 24_000.0, 24_000.0),
            (4, 1, 5.6, None, 25_000.0, 30_000.0, 30_000.0, None),
        ],
        TAX_RESULTS,
    ),
    "resource_change_histogram": Example(
        POVERTY_PERSONS,
        [(1, -5000.0, -4500.0, 1), (5, -3000.0, -2500.0, 0), (6, -2500.0, -2000.0, 2)]
        + [(13, 1000.0, 1500.0, 1), (30, 9500.0, 10_000.0, 1)],
        TAX_RESULTS,
        where="n > 0 OR bin = 5",
    ),
    "poverty_transitions": Example(
        POVERTY_PERSONS,
        [
            ("reform_a", "Child", "poor", "not_poor", 1, 20.3),
            ("reform_a", "Adult", "poor", "not_poor", 1, 10.1),
            ("reform_a", "Adult", "not_poor", "not_poor", 1, 33.3),
            ("reform_a", "Adult", "unknown", "unknown", 1, 5.6),
            ("reform_a", "Senior", "deep", "poor", 1, 30.7),
        ],
        TAX_RESULTS,
    ),
    "population_age_profile": Example(
        POVERTY_PERSONS,
        [
            (1, 8.0, 1, 20.3, 100.0),
            (16, 39.0, 3, 49.0, 100.0),
            (30, 70 - 62 / 30, 1, 30.7, 100.0),
        ],
        columns="bin lo n_persons population total_population",
        where="n_persons > 0",
    ),
    "classify_dependency": Example(
        [
            make_person(1, age=17, income=4300, deye=1),
            make_person(2, age=18, income=4301),
            make_person(3, income=None, deye=9),
        ],
        [
            (1, "Under 18", "No Income", 1),
            (2, "Over 18", "Income Earned", 0),
            (3, "Over 18", None, None),
        ],
        columns="serial flag_18 flag_inc blind",
    ),
    "population_with_children": Example(
        [*HOUSEHOLD, make_weighted_person(7, 2, age=18)],
        [(Decimal("0.00"), 2), (Decimal("5.50"), 1), (Decimal("6.60"), 1)],
    ),
    "dependent_householder_sizes": Example(
        [
            make_person(1, age=20, sch=2),
            make_person(2, dis=1, wkhp=None),
            make_person(3, age=17),
            make_person(3, 2),
            make_person(4),
        ],
        [(1, 2, 2 / 3), (2, 1, 1 / 3)],
    ),
    "unpartnered_profile": Example(
        [
            make_weighted_person(1, 1, famsize=3, sploc=9),
            make_weighted_person(2, 1, 2, famsize=3, subfam=1),
            make_weighted_person(16, 3),
        ]
        + [
            make_weighted_person(4, 1, 3, age=20, sch=2, famsize=3, momloc=2),
            make_weighted_person(8, 2, famsize=2),
        ],
        [("all", 0, 3, 14.0), ("famsize", 2, 1, 8.0), ("famsize", 3, 2, 6.0)]
        + [("subfam", 0, 1, 8.0), ("subfam", 1, 2, 6.0)],
    ),
    "income_reconciliation": Example(
        [
            make_person(1),
            make_person(2, income=-700),
            make_weighted_person(2.5, 1, 2, age=16, income=400, famunit=2),
        ],
        [
            (42, "wagp", 30_400, 30_000, 400, 1000.0),
            (42, "semp", -700, -700, 0, 0.0),
            (42, "pap", 0, 0, 0, 0.0),
        ],
        where="income_source IN ('wagp', 'semp', 'pap')",
    ),
    "approx_income_quantiles": Example(
        [
            make_person(n, income=income, weight=w)
            for n, (income, w) in enumerate([(-5, 30), (0, 500), (70, 50), (900, 20)])
        ],
        [
            (10, 3, -5),
            (25, 3, -5),
            (50, 3, 70),
            (75, 3, 70),
            (90, 3, 900),
            (99, 3, 900),
        ],
        columns="pct n_recipients amount",
        where="income_source = 'pincp'",
    ),
    "impute_medical_expenses": Example(
        [
            make_person(1, spm_totval=100.1),
            make_person(2, spm_totval=100.3, spm_medxpns=2.0),
            make_person(3, spm_totval=99.9, spm_medxpns=3.0),
            make_person(4, spm_totval=100.1, spm_medxpns=4.0, st=1),
            make_person(5),
            make_person(5, 2),
        ],
        [(1, 42, 1, 3, 3.0), (5, 42, 2, None, None)],
    ),
    "kinship_groups": Example(
        RELATIVES,
        [
            (1, 1, 1, 3, 2, 1, False),
            (1, 2, 1, 3, 2, 0, False),
            (1, 3, 1, 3, 2, 0, False),
        ]
        + [
            (1, 4, 4, 2, 1, 1, True),
            (1, 5, 4, 2, 1, 1, True),
            (1, 6, 6, 1, 1, 0, False),
        ],
    ),
    "pointer_audit": Example(
        RELATIVES,
        [
            (1, 1, "momloc", 2, "same_target"),
            (1, 1, "poploc", 2, "same_target"),
            (1, 2, "sploc", 3, "not_mutual"),
        ]
        + [
            (1, 3, "poploc", 3, "self"),
            (1, 4, "momloc", 5, "circular"),
            (1, 5, "momloc", 4, "circular"),
        ]
        + [(1, 6, "sploc", 9, "dangling")],
    ),
    "lookup_relatives": Example(
        RELATIVES,
        [
            (1, None, 35, 700),
            (2, 36, None, None),
            (3, None, None, 30_000),
            (4, None, 51, None),
            (5, None, 50, None),
        ]
        + [(6, None, None, None)],
        columns="pernum partner_age mother_age father_income",
    ),
    "unit_diagnostics_report": Example(
        HOUSEHOLD,
        [
            ("key_suffix", "00100", 3),
            ("key_suffix", "00200", 1),
            ("key_suffix", "10104", 1),
            ("subfam", "0", 5),
        ]
        + [("role_marital", item, 1) for item in ("Payer|1", "Spouse|1", "Payer|5")]
        + [("role_marital", "Non-Payer|5", 2), ("all_dependent_rule", "Under 18", 1)]
        + [("filers_per_unit", item, 1) for item in "012"],
    ),
    "unit_overlap_profile": Example(
        HOUSEHOLD, [(1, 0, 1, 1, 1, 2.2), (2, 1, 1, 1, 4, 14.3)]
    ),
    "tax_unit_rosters": Example(
        HOUSEHOLD,
        [
            (100100, 1, 1, 0.75),
            (100100, 3, 2, 0.25),
            (100100, 2, 3, 0.0),
            (100200, 5, 1, None),
            (110104, 4, 1, 1.0),
        ],
        columns="taxid pernum member_no income_share",
    ),
    "link_audit": Example(
        SURVEY_PERSONS,
        [
            ("acs_person", outcome, 1)
            for outcome in ("repeat", "not_housing_unit", "unmatched")
        ]
        + [("ipums_person", outcome, 1) for outcome in ("repeat", "unmatched")]
        + [
            (table, "linked", 2)
            for table in ("acs_person", "ipums_person", "spm_person")
        ],
        TABLES_WITH_MISSING_ROWS,
        "source_table outcome n_rows",
    ),
    "link_rates": Example(
        SURVEY_PERSONS, [(42, "Adult", 3, 2, 0.7)], TABLES_WITH_MISSING_ROWS
    ),
    "read_fixed_width": Example(
        [],
        [
            (0, "bad_field", 7, None),
            (1, "ok", 7, 10.1),
            (2, "bad_field", 10**13, 20.3),
            (3, "ok", 10**13 - 1, 0.7),
        ]
        + [(4, "no_codebook", None, None)],
        EXTRACTS,
        "line_id status serial perwt",
    ),
    "labelled_code_frequencies": Example(
        [],
        [("known", "SEX", 1, "Male", 3, 30.4), ("known", "SEX", 2, None, 1, 0.7)],
        EXTRACTS,
    ),
    "infer_csv_schema": Example(
        [],
        [(1, "Id", "integer", 2, 0), (2, "share", "decimal", 2, 0)]
        + [(3, "note", "text", 1, 1), (4, "unused", "empty", 0, 2)],
        {
            "acs_csv_line": [
                {"file_name": "a", "line_no": n, "line_text": text}
                for n, text in enumerate(CSV_LINES, 1)
            ]
        },
        "column_no column_name inferred_type n_values n_nulls",
    ),
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield a future per selected example. Queries run concurrently because jobs this small spend most of their time waiting."""

    def run_example(name: str, data_dir):
        example = EXAMPLES[name]
        write_person_tables(spark, data_dir, example.persons, **example.tables)
        return (
            all_queries()[name](spark, str(data_dir))
            .where(example.where)
            .select(*example.columns.split())
            .toArrow()
        )

    selected_tests = [
        item for item in request.session.items if "answers" in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(answers, name):
    assert_same_rows(answers[name].result(), EXAMPLES[name].expected)


def test_drift_is_max_distance_between_weighted_cdfs(spark):
    def make_units_df(*weights_and_incomes):
        rows = [
            dict.fromkeys(TAX_UNIT_SCHEMA.names, 0) | {"wt_p": weight, "agi": agi}
            for weight, agi in weights_and_incomes
        ]
        return make_df(spark, rows, TAX_UNIT_SCHEMA)

    old_df = make_units_df((1.1, -10), (1.1, 0), (2.2, 30))
    new_df = make_units_df((0.7, 0), (2.1, 10), (0.7, 30))
    report_df = compute_unit_drift(old_df, new_df, limit=0.3)
    assert_same_rows(
        report_df.where("variable IN ('agi', 'mars')"),
        [
            ("agi", 3, 3, 12.5, 12.0, 0.75, 0.8, 0.3, False),
            ("mars", 3, 3, 0.0, 0.0, 0.0, 0.0, 0.0, False),
        ],
    )
    empty_input_report_df = compute_unit_drift(old_df, make_units_df()).select(
        "variable", "n_old", "n_new", "new_mean", "distance", "drifted"
    )
    assert_same_rows(
        empty_input_report_df, [(name, 3, 0, None, None, None) for name in VARIABLES]
    )
