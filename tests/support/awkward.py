"""Generate a small synthetic dataset with a high density of edge cases.

It covers survey answers at rule boundaries, invalid family pointers, ID collisions, SPM units that span households
and states and have inconsistent values, replicate weights that cancel out, and deliberately corrupted raw text.
"""

from __future__ import annotations

from itertools import cycle, groupby, product
from pathlib import Path
from random import Random

from hearthline.functions.groups import RACE_GROUPS
from hearthline.functions.replicates import REPLICATE_COLUMNS
from hearthline.sources import schemas
from tests.support.frames import write_tables
from tests.support.households import make_person, result, make_revision

STATES = (42, 42, 42, 1, 36)
SCENARIOS = ("baseline", "reform_a", "reform_b", "Baseline", "it's {odd}")
AGES = (0, 5, 6, 12, 13, 17, 18, 18, 20, 21, 23, 23, 24, 25, 26, 40, 40, 50, 65, 66, 90)
INCOMES = (None, -100, 0, 0, 1, 4300, 4301, 5000, 5001, 10_000, 10_001, 30_000, 250_000)
CASH_INCOMES = (
    None,
    -1,
    0,
    0.1,
    4999,
    4999.5,
    5000,
    10_000,
    10_000.3,
    19_999,
    19_999.5,
    20_000,
    50_000,
)
AMOUNTS = (None, 0.0, 0.0, 0.0, 0.1, 0.2, -0.3, 1200.0)
THRESHOLDS = (None, -10.0, 0.0, 10_000.0, 10_000.3, 19_400.0, 20_000.0, 20_000.0)
CORRUPT_NUMBERS = (
    "1.0",
    "1e3",
    "12x",
    "+",
    "1-2",
    "1 2",
    "\t7",
    "٣",
    "na",
    '"1,000"',
    str(2**31),
    "9" * 20,
    "",
    "NA",
)


def write_edge_case_tables(
    output_dir: Path, seed: int = 1, n_households: int = 260
) -> str:
    random = Random(seed)
    persons = _population(random, range(1, n_households), ("2017", "2018"))
    persons += _make_household(random, 10**13 - 1, 99, "2016") + [
        _make_sole_resident(random, n_households)
    ]
    new_wave = _population(random, range(5000, 5060), ("2019",))
    return write_tables(
        output_dir,
        acs_person=_inject_linkage_errors(random, persons, _corrupt_serialno),
        ipums_person=_inject_linkage_errors(
            random, persons, lambda _, row: {"serial": row["serial"] % 10**7 + 10**7}
        ),
        spm_person=_inject_linkage_errors(random, persons, _corrupt_serialno),
        spm_new_wave=_inject_linkage_errors(random, new_wave, _corrupt_serialno),
        scenario_result=_add_duplicates(random, _results(random, persons)),
        acs_revision=_add_duplicates(random, _revisions(random, persons)),
        acs_csv_line=_make_csv_lines(random, new_wave),
        ipums_line=_make_fixed_width_lines(random, new_wave),
        codebook=[
            {"extract_name": name, "xml_text": _make_codebook(layout)}
            for name, layout in LAYOUTS.items()
        ],
        band_benchmark=[
            {"band_order": band, "benchmark_pct": share}
            for band, share in ((1, 9), (3, 11), (5, 25))
        ],
        control_share=_make_control_shares(random),
        spm_stray=_inject_linkage_errors(
            random, _make_mistyped_households(random, persons), _corrupt_serialno
        ),
    )


def _population(random: Random, serials: range, years: tuple[str, ...]) -> list[dict]:
    sizes = (1, 1, 2, 3, 4, 5, 8)
    return [
        row
        for serial in serials
        for row in _make_household(
            random, serial, random.choice(sizes), random.choice(years)
        )
    ]


def _make_household(random: Random, serial: int, size: int, year: str) -> list[dict]:
    housing_type = random.choice(["HU"] * 15 + ["GQ"])
    family = _make_family(random, serial)
    members = []
    for pernum in range(1, size + 1):
        serial_suffix = serial % 10**6 + (10**6 if random.random() < 0.05 else 0)
        ids = {
            "serialno": f"{year}{housing_type}{serial_suffix:07d}",
            "cbserial": f"{year}01{serial_suffix:07d}",
        }
        pointers = {
            name: random.choice([0, random.randint(-1, size + 1)])
            for name in ("sploc", "momloc", "poploc")
        }
        family_structure = {
            "famunit": random.choice((1, 1, 1, 1, 1, 2, 0, 99)),
            "subfam": random.choice((0, 0, 0, 0, 1, 2, 99)),
            "relate": random.choice(
                (1, 1, 1, 12) if pernum == 1 else (1, 2, 3, 3, 9, 11)
            ),
            "famsize": random.choice((1, size)),
        }
        weights = {"perwt": random.randint(1, 60) / 4, "wt": random.randint(1, 60) / 4}
        demographics = {
            "race": random.randint(0, 5),
            "hispanic": random.choice((0, 0, 0, 1, 2)),
            "age": random.choice(AGES),
        }
        member_family = (
            family if random.random() < 0.8 else _make_family(random, serial)
        )
        overrides = (
            ids | pointers | family_structure | weights | demographics | member_family
        )
        members.append(
            make_person(serial, pernum) | _make_survey_answers(random) | overrides
        )
    return members


def _make_sole_resident(random: Random, serial: int) -> dict:
    """Build the only person in a state, area and race group, with one replicate weight set to 0."""
    return (
        make_person(serial)
        | _make_survey_answers(random)
        | {"st": 56, "puma": 5600100, "pincp": 7, "pwgtp7": 0, "spm_totval": 1.0}
    )


def _make_family(random: Random, serial: int) -> dict:
    state = random.choice(STATES)
    return {
        "spm_id": random.choice((serial, serial, serial, serial + 1, -7)),
        "st": state,
        "puma": state * 100_000 + random.choice((3200, 3201, 3205, 3211, 3212)),
        "spm_totval": random.choice(CASH_INCOMES),
        "spm_resources": random.choice(CASH_INCOMES),
        "spm_povthreshold": random.choice(THRESHOLDS),
        **{
            name: random.choice(AMOUNTS)
            for name in (*schemas.BENEFITS, *schemas.COSTS, "spm_childcarexpns")
        },
    }


def _make_survey_answers(random: Random) -> dict:
    return {
        "agep": random.choice(AGES),
        "mar": random.choice((1, 1, 1, 2, 2, 3, 5, 5, 6)),
        "marhw": random.choice((None, 1, 2)),
        "sch": random.choice((None, 1, 2, 3)),
        "schl": random.choice((None, *range(10, 25))),
        "dis": random.choice((1, 2, 2)),
        "deye": random.choice((1, 2, 2, 9)),
        "wkhp": random.choice((None, None, 0, 10, 40, 55)),
        "pwgtp": random.randint(1, 15),
        **{name: random.choice(INCOMES) for name in ("pincp", *schemas.INCOME_SOURCES)},
        **{name: random.randint(-20, 40) for name in REPLICATE_COLUMNS},
    }


def _corrupt_serialno(random: Random, row: dict) -> dict:
    serialno = row["serialno"]
    return {
        "serialno": random.choice(
            (serialno.lower(), serialno + " ", f'{serialno[:6]}, "{serialno[6:]}')
        )
    }


def _inject_linkage_errors(
    random: Random, persons: list[dict], corrupt_id
) -> list[dict]:
    """Build one file's rows, with a few dropped, given a corrupted ID, or emitted under both IDs."""
    rows = []
    for row in persons:
        corrupted_row = row | corrupt_id(random, row)
        rows += random.choices(
            ([row], [], [corrupted_row], [row, corrupted_row]), (94, 2, 2, 2)
        )[0]
    return _add_duplicates(random, rows)


def _add_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows = rows + random.choices(rows, k=len(rows) // 10) + [rows[0]] * 40
    return random.sample(rows, len(rows))


def _results(random: Random, persons: list[dict]) -> list[dict]:
    taxids = {
        row["serial"] * 100_000 + row["famunit"] * 100 + code
        for row in persons
        for code in (row["subfam"], 10_000 + row["pernum"])
    }
    amounts = (None, 0.0, 0.1, 0.3, -9999.7, 1000.0, 1000.0, 10_000.0)
    runs = []
    for taxid, scenario in product(sorted(taxids), SCENARIOS):
        for hour in random.sample(
            (0, 0.99999, 1, 23.5, 100.25, 300), random.choice((0, 1, 1, 1, 2, 3))
        ):
            delay = random.choice((-0.0001, 0, 1, 1.0002, 1.0003, 140))
            run = result(taxid, random.choice(amounts), scenario, hour, delay)
            runs.append(
                run
                | {
                    "st": random.choice(STATES),
                    "aftertax_income": random.choice(amounts),
                }
            )
    return runs


def _revisions(random: Random, persons: list[dict]) -> list[dict]:
    """Generate multiple revisions for a sample of persons. Some have nulls in columns the base file always populates."""
    revisions = []
    for revision_id, row in enumerate(
        random.choices(random.sample(persons, 90), k=200)
    ):
        null_fields = {
            name: None
            for name in ("mar", "dis", "deye", "agep", "st", "pwgtp3")
            if random.random() < 0.2
        }
        change_kind = random.choice(("upsert", "upsert", "delete"))
        payload = row | _make_survey_answers(random) | null_fields
        arrival = (0, 1, 2, 23.5, 150)[revision_id % 5]
        revisions.append(
            make_revision(
                revision_id, payload, change_kind, random.randint(0, 2), arrival
            )
        )
    return revisions


def _make_mistyped_households(random: Random, persons: list[dict]) -> list[dict]:
    """Copy each household twice, perturbing ages, weights and up to three serial digits. The serials often collide."""
    households = [
        (serialno, list(members))
        for serialno, members in groupby(persons, lambda row: row["serialno"])
    ]
    rows = []
    for serialno, members in households * 2:
        serial_chars = list(serialno)
        for position in random.sample([3, 6, 10, 11, 12], random.randint(0, 3)):
            serial_chars[position] = random.choice("0127")
        for row in members:
            age = row["agep"] + random.choice((0, 0, 1, -1, 2))
            weight = row["pwgtp"] + random.choice((0, 0, 1, 1.25))
            rows.append(
                row | {"serialno": "".join(serial_chars), "age": age, "wt": weight}
            )
    return list({(row["serialno"], row["sporder"]): row for row in rows}.values())


def _make_control_shares(random: Random) -> list[dict]:
    groups = [("age", label) for label in ("Child", "Adult", "Senior", "Infant")]
    groups += [("race", label) for label in (*RACE_GROUPS, "Unknown")] + [
        ("tenure", "Adult")
    ]
    return [
        {
            "st": state,
            "margin_name": margin,
            "group_label": label,
            "target_share": random.uniform(0.05, 0.6),
        }
        for state in (1, 42, 56, 99)
        for margin, label in groups
        if random.random() < 0.8
    ]


def _make_csv_lines(random: Random, persons: list[dict]) -> list[dict]:
    schema_columns = schemas.SURVEY_PERSON_SCHEMA.names
    headers = {
        "plain.csv": schema_columns,
        "corrupt.csv": schema_columns,
        "shuffled.csv": random.sample(
            [*schema_columns, "note", "factor"], len(schema_columns) + 2
        ),
        "no_schooling.csv": [name for name in schema_columns if name != "schl"],
        "no_weight.csv": [name for name in schema_columns if name != "pwgtp9"],
        "header_only.csv": ["serialno", "note"],
    }
    notes = (
        "NA",
        "",
        "téléphone",
        '"said ""no, thanks"""',
        '""',
        '"' + 'called, ""busy"", ' * 2000 + '"',
    )
    files = {
        name: [
            ",".join(
                random.choice((column, column.upper(), f'"{column}"'))
                for column in columns
            )
        ]
        for name, columns in headers.items()
    }

    def format_cell(value: object) -> str:
        if value is None:
            return random.choice(("", "NA", " NA ", '"NA"'))
        signed = f"{value:+03d}" if isinstance(value, int) else value
        return random.choices(
            (str(value), f" {value} ", f'" {value}"', signed), (197, 1, 1, 1)
        )[0]

    for row in (
        persons + persons[:10] + [row | {"pwgtp80": 999} for row in persons[10:20]]
    ):
        name = random.choices(list(headers), (6, 0, 6, 3, 1, 0))[0]
        extra_fields = {
            "note": random.choice(notes),
            "factor": random.choice(("1", "-1.50", "9" * 30)),
        }
        cells = [
            (
                extra_fields[column]
                if column in extra_fields
                else format_cell(row.get(column))
            )
            for column in headers[name]
        ]
        if random.random() < 0.05:
            cells[random.randrange(1, 22)] = random.choice(CORRUPT_NUMBERS)
        line = ",".join(cells)
        variants = (
            [line],
            [line, line],
            [line + ","],
            [",".join(cells[1:])],
            [line, "", " ", files[name][0]],
        )
        files[name] += random.choices(variants, (88, 4, 2, 2, 4))[0]
    for column, text in product(
        ("serialno", "agep", "schl", "wagp", "pwgtp80"), CORRUPT_NUMBERS
    ):
        files["corrupt.csv"].append(
            ",".join(
                text if c == column else format_cell(persons[-1].get(c))
                for c in schema_columns
            )
        )
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


# (variable, width, implied decimals) in field order. Each field is followed by one filler character.
_SHARED_FIELDS = [
    (name, 3, 0)
    for name in ("PERNUM", "FAMUNIT", "SUBFAM", "RELATE", "SPLOC", "MOMLOC", "POPLOC")
]
LAYOUTS = {
    "full": [
        ("SERIAL", 8, 0),
        ("CBSERIAL", 14, 0),
        *_SHARED_FIELDS,
        ("FAMSIZE", 11, 0),
        ("PERWT", 6, 2),
        ("INCTOT", 7, 0),
    ],
    "reordered": [
        ("PERWT", 7, 3),
        *_SHARED_FIELDS[::-1],
        ("FAMSIZE", 2, 0),
        ("CBSERIAL", 13, 0),
        ("SERIAL", 5, 0),
    ],
    "partial": [("SERIAL", 8, 0), *_SHARED_FIELDS],
    "blank": [],
}


def _make_codebook(layout: list[tuple[str, int, int]]) -> str:
    labels = {
        "11": " Lodger &amp; fiancé(e) ",
        "01": "<![CDATA[Head <main>]]>",
        "2": "\n  Spouse\n",
        "-1": "NA",
        "77": "Unused",
    }
    codes = "".join(
        f"<catgry><catValu>{code}</catValu><labl>{text}</labl></catgry>"
        for code, text in labels.items()
    )
    variables, start = [], 1
    for name, width, decimals in layout:
        scale = f'dcml="{decimals}" ' if decimals else ""
        title = (
            ""
            if name == "SPLOC"
            else f'<labl level="variable"> {name.title()} &lt;code&gt; </labl>'
        )
        variables.append(
            f'<var {scale}name="{name}"><location width="{width}" StartPos="{start}"/>'
            f"<txt><![CDATA[<labl>a note</labl>]]></txt>{codes if name in ('RELATE', 'SPLOC') else ''}{title}</var>"
        )
        start += width + 1
    body = f"<dataDscr>{''.join(variables)}</dataDscr>"
    return (
        f'<?xml version="1.0"?>\n<codeBook xmlns="ddi:codebook:2_5">{body}</codeBook>'
    )


def _make_fixed_width_lines(random: Random, persons: list[dict]) -> list[dict]:
    lines = []
    rows = persons + persons[:10] + [row | {"relate": 7} for row in persons[30:40]]
    for row, name in zip(
        rows, cycle(["full", "reordered"] * 20 + ["partial", "blank", "FULL"])
    ):
        fields = []
        for variable, width, decimals in LAYOUTS[name.lower()]:
            value = (
                (row["pincp"] or 0) if variable == "INCTOT" else row[variable.lower()]
            )
            text = str(round(value * 10**decimals) if variable == "PERWT" else value)
            pad = (
                str.rjust
                if variable == "CBSERIAL"
                else random.choice((str.zfill, str.ljust))
            )
            corrupt_values = (
                " " * width,
                "9" * width,
                "0" * width,
                "+1".rjust(width),
                "é".rjust(width),
            )
            fields.append(
                random.choice(corrupt_values)
                if random.random() < 0.012
                else pad(text, width)
            )
        text = random.choice("|é😀").join(fields)
        text = random.choices(
            (text, text[: random.randrange(len(text) + 1)], text + "x" * 3000),
            (92, 5, 3),
        )[0]
        lines.append({"line_id": len(lines), "extract_name": name, "line_text": text})
    return lines
