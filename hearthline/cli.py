"""The command line: one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from hearthline.errors import InputError
from hearthline.models.household_weights import CalibrationLimits
from hearthline.models.stray_households import MatchRules
from hearthline.operators.filing_units import build_unit_members
from hearthline.operators.linking import link_persons
from hearthline.operators.results import get_scenario_names
from hearthline.parameters import Area, BuildOptions, Comparison, DependencyRules
from hearthline.plans.calculator_exchange import (
    load_scenario_results,
    open_export,
    run_outcome_update,
)
from hearthline.plans.drift_report import DRIFT_THRESHOLD, run_drift_report
from hearthline.plans.file_alignment import run_file_alignment
from hearthline.plans.person_link import run_person_link
from hearthline.plans.protected_tables import MIN_PERSONS, run_protected_table
from hearthline.plans.raw_wave import run_raw_unit_build
from hearthline.plans.reform_report import run_reform_report
from hearthline.plans.result_import import run_result_import
from hearthline.plans.result_store import ResultStore, read_results
from hearthline.plans.scenario_comparison import run_comparison, run_single_reform
from hearthline.plans.scenario_report import run_scenario_report
from hearthline.plans.state_packages import MAX_STATES, run_state_packages
from hearthline.plans.state_study import run_state_study
from hearthline.plans.stray_recovery import run_unmatched_household_recovery
from hearthline.plans.survey_refresh import UnitRegister, run_survey_revision
from hearthline.plans.unit_build import SavedBuild, read_members, run_unit_build
from hearthline.plans.weight_calibration import run_weight_calibration
from hearthline.queries.catalog import all_queries
from hearthline.session import build_session
from hearthline.sources import schemas
from hearthline.sources.codebook import scan_codebooks
from hearthline.sources.fixed_width import scan_fixed_width
from hearthline.sources.person_files import PersonFiles, PersonPaths
from hearthline.sources.state_store import StateStore
from hearthline.sources.survey_csv import CsvText
from hearthline.sources.tables import read_table, write_table
from hearthline.streaming.arrivals import read_file_stream
from hearthline.streaming.poverty import ScenarioPoverty
from hearthline.streaming.results import ResultArrivals, ResultTotals, ScenarioPairs
from hearthline.streaming.sessions import CalculatorSessions
from hearthline.streaming.survey import PopulationTotals, RevisedUnits

Command = Callable[[SparkSession, Namespace], None]

PATH_HELP = {
    "survey": "survey person file (Parquet, or CSV if it ends in .csv)",
    "relationships": "relationship file",
    "poverty": "poverty-measure file",
    "strays": "poverty rows whose household numbers are mistyped",
    "controls": "outside age and race shares by state",
    "by-state": "output folder of store-by-state",
    "survey-csv": "raw survey CSV files",
    "fixed-width": "fixed-width relationship files, named like their codebooks",
    "codebooks": "XML codebooks",
    "results": "table of scenario results; where they are only read, also the output folder of merge-results",
    "store": "output folder of merge-results",
    "revisions": "table of survey revisions",
    "benchmark": "outside shares of subsidy recipients by income band",
    "build": "output folder of build-units; for the imports and update-outcomes, also that of refresh-units",
    "new-build": "output folder of build-units or build-raw for the new wave",
    "landing": "folder in which new Parquet files arrive",
    "output": "folder to publish in",
}
PERSON_FILES = ("survey", "relationships", "poverty")

# Streaming job -> the schema of what arrives, and how to make the job from the session and the arguments.
STREAMS = {
    "result-totals": (
        schemas.SCENARIO_RESULT_SCHEMA,
        lambda spark, args: ResultTotals(spark, args.output),
    ),
    "result-arrivals": (
        schemas.SCENARIO_RESULT_SCHEMA,
        lambda spark, args: ResultArrivals(spark, args.output),
    ),
    "calculator-sessions": (
        schemas.SCENARIO_RESULT_SCHEMA,
        lambda spark, args: CalculatorSessions(spark, args.output),
    ),
    "scenario-pairs": (
        schemas.SCENARIO_RESULT_SCHEMA,
        lambda spark, args: ScenarioPairs(
            spark, args.output, Comparison(args.baseline, args.reform)
        ),
    ),
    "scenario-poverty": (
        schemas.SCENARIO_RESULT_SCHEMA,
        lambda spark, args: ScenarioPoverty(
            build_unit_members(_read_person_files(spark, args), _rules(args)),
            args.output,
        ),
    ),
    "population-totals": (
        schemas.SURVEY_PERSON_SCHEMA,
        lambda spark, args: PopulationTotals(spark, args.output),
    ),
    "revised-units": (
        schemas.SURVEY_REVISION_SCHEMA,
        lambda spark, args: RevisedUnits(
            _read_person_files(spark, args),
            args.output,
            BuildOptions(rules=_rules(args)),
        ),
    ),
}


def link(spark: SparkSession, args: Namespace) -> None:
    """Link the three person files into one table."""
    run_person_link(spark, _get_person_paths(args), args.output)


def match_strays(spark: SparkSession, args: Namespace) -> None:
    """Give poverty rows with mistyped household numbers to the households that lack such rows."""
    inputs = (args.survey, args.poverty, args.strays)
    rules = MatchRules(args.max_wrong, score_above=args.score_above)
    run_unmatched_household_recovery(
        spark, *inputs, args.output, rules, args.fit_weights
    ).groupBy("status").count().show()


def align_files(spark: SparkSession, args: Namespace) -> None:
    """Pair the survey and relationship files by their order, where they share no key."""
    survey = read_table(spark, args.survey, schemas.SURVEY_PERSON_SCHEMA)
    relationships = read_table(
        spark, args.relationships, schemas.RELATIONSHIP_PERSON_SCHEMA
    )
    aligned = run_file_alignment(survey, relationships, args.output)
    aligned.selectExpr("count(*) AS n_rows", "count(partner_row_no) AS n_paired").show()


def store_by_state(spark: SparkSession, args: Namespace) -> None:
    """Store the three person files by state, for build-states."""
    StateStore(spark, args.output).load(_get_person_paths(args))


def build_states(spark: SparkSession, args: Namespace) -> None:
    """Build or rebuild the study packages of some states, or of all."""
    options = BuildOptions(None, args.tax_year, _rules(args), args.strict_roles)
    packages = run_state_packages(
        StateStore(spark, args.by_state), args.states, args.output, options
    )
    packages.manifest().show(MAX_STATES, truncate=False)


def build_units(spark: SparkSession, args: Namespace) -> None:
    """Build tax units and write the calculator file."""
    print(
        run_unit_build(
            spark,
            _get_person_paths(args),
            args.output,
            _options(args),
            args.person_format,
        ).calculator_file
    )


def build_raw(spark: SparkSession, args: Namespace) -> None:
    """Build tax units from raw CSV and fixed-width files."""
    build = run_raw_unit_build(
        CsvText.from_files(spark, args.survey_csv),
        scan_fixed_width(spark, args.fixed_width),
        scan_codebooks(spark, args.codebooks),
        read_table(spark, args.poverty, schemas.POVERTY_PERSON_SCHEMA),
        args.output,
        _options(args),
    )
    print(build.calculator_file)


def import_results(spark: SparkSession, args: Namespace) -> None:
    """Check the calculator's result files against a build, and append them to the results table."""
    rows = load_scenario_results(
        open_export(spark, args.build), dict(args.files), datetime.now(UTC)
    )
    rows.write.mode("append").parquet(args.results)


def import_columns(spark: SparkSession, args: Namespace) -> None:
    """Bring every column of the calculator's result files back to units and persons."""
    figures = run_result_import(
        open_export(spark, args.build), dict(args.files), args.output, args.baseline
    )
    figures.orderBy("scenario", "variable").show(figures.count(), truncate=False)


def merge_results(spark: SparkSession, args: Namespace) -> None:
    """Merge new deliveries into the store of each unit's newest results."""
    merged = ResultStore(spark, args.output).merge(
        read_table(spark, args.results, schemas.SCENARIO_RESULT_SCHEMA)
    )
    print(f"merged {len(merged)} deliveries")


def compare(spark: SparkSession, args: Namespace) -> None:
    """Write every person's outcomes under a baseline and a reform."""
    _require_scenarios(spark, args.results, args.baseline, args.reform)
    run_comparison(
        spark,
        args.build,
        args.results,
        args.output,
        Comparison(args.baseline, args.reform),
    )


def single_reform(spark: SparkSession, args: Namespace) -> None:
    """Print the poverty shares under one scenario."""
    _require_scenarios(spark, args.results, args.scenario)
    run_single_reform(
        spark,
        _get_member_source(spark, args),
        args.results,
        args.scenario,
        _rules(args),
    ).show()


def report(spark: SparkSession, args: Namespace) -> None:
    """Write the reform report for a reporting area."""
    _require_scenarios(spark, args.results, args.baseline, args.reform)
    inputs = (_get_member_source(spark, args), args.results, args.benchmark)
    comparison = Comparison(args.baseline, args.reform)
    run_reform_report(
        spark, *inputs, args.output, Area(*args.area), comparison, _rules(args)
    ).show(vertical=True)


def report_scenarios(spark: SparkSession, args: Namespace) -> None:
    """Write every scenario's poverty by state, from a saved build and the merged results."""
    if not ResultStore(spark, args.store).merged_deliveries():
        raise InputError(f"no results have been merged into {args.store}")
    run_scenario_report(spark, args.build, args.store, args.output).orderBy(
        "scenario", "st"
    ).show()


def update_outcomes(spark: SparkSession, args: Namespace) -> None:
    """Write each person's poverty status from refreshed units and their newest results."""
    _require_scenarios(spark, args.results, args.baseline, args.reform)
    comparison = Comparison(args.baseline, args.reform)
    run_outcome_update(
        open_export(spark, args.build),
        read_results(spark, args.results),
        args.output,
        comparison,
    )


def calibrate_weights(spark: SparkSession, args: Namespace) -> None:
    """Give each household one weight that brings its state close to outside shares."""
    controls = read_table(spark, args.controls, schemas.CONTROL_SHARE_SCHEMA)
    files = _read_person_files(spark, args)
    limits = CalibrationLimits(*args.bounds, args.penalty)
    survey = files.survey if args.replicates else None
    run_weight_calibration(link_persons(files), controls, args.output, limits, survey)


def publish_table(spark: SparkSession, args: Namespace) -> None:
    """Release persons by state, filing role and marital status, with small cells protected."""
    members, _ = read_members(spark, _get_member_source(spark, args), _rules(args))
    run_protected_table(members, args.output, args.min_persons).groupBy(
        "small", "hidden"
    ).count().show()


def drift(spark: SparkSession, args: Namespace) -> None:
    """Compare the units of two builds, and print the variables that have drifted."""
    builds = (SavedBuild(spark, folder) for folder in (args.build, args.new_build))
    run_drift_report(*builds, args.output, args.limit).where("drifted").show(
        len(schemas.TAX_UNIT_SCHEMA)
    )


def state_study(spark: SparkSession, args: Namespace) -> None:
    """Run one state in restartable stages. Without --results it stops at the calculator hand-off."""
    progress = run_state_study(
        spark,
        _get_person_paths(args),
        args.output,
        args.state,
        args.results,
        _options(args),
    )
    print(progress.calculator_file)
    if progress.rates is not None:
        progress.rates.show()


def revise_survey(spark: SparkSession, args: Namespace) -> None:
    """Write the survey person file with its revisions applied."""
    print(run_survey_revision(spark, args.survey, args.revisions, args.output).counts)


def refresh_units(spark: SparkSession, args: Namespace) -> None:
    """Update stored units after revisions, and write those that need recalculating."""
    if args.build:
        register = UnitRegister.from_build(SavedBuild(spark, args.build), args.output)
    else:
        register = UnitRegister(spark, args.output, _options(args))
    revisions = read_table(spark, args.revisions, schemas.SURVEY_REVISION_SCHEMA)
    register.refresh(_read_person_files(spark, args), revisions)
    print(register.recalculation_file)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the Parquet files that land in a folder."""
    schema, make_job = STREAMS[args.name]
    job = make_job(spark, args)
    arrivals = read_file_stream(spark, args.landing, schema, args.files_per_batch)
    if args.every:
        job.start(arrivals, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(arrivals).show()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of the standard tables."""
    result = all_queries()[args.name](spark, args.tables)
    if args.output:
        write_table(result, args.output, args.format)
    else:
        result.show(truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hearthline",
        description="Tax units and poverty estimates from household surveys.",
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *paths: str) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        added.set_defaults(run=command)
        for path in paths:
            added.add_argument(
                f"--{path}", required=True, metavar="PATH", help=PATH_HELP[path]
            )
        return added

    add(link, *PERSON_FILES, "output")
    add(align_files, "survey", "relationships", "output")

    command = add(match_strays, "survey", "poverty", "strays", "output")
    command.add_argument(
        "--max-wrong",
        type=int,
        default=MatchRules.max_wrong,
        help="default: %(default)s characters",
    )
    command.add_argument(
        "--score-above",
        type=float,
        default=MatchRules.score_above,
        help="default: %(default)s",
    )
    command.add_argument(
        "--fit-weights",
        action="store_true",
        help="decide by a learned probability instead",
    )

    add(store_by_state, *PERSON_FILES, "output")
    command = _add_build_args(add(build_states, "by-state", "output"))
    command.add_argument(
        "--states", nargs="+", type=int, metavar="CODE", help="default: all"
    )

    command = _add_common_args(add(build_units, *PERSON_FILES, "output"))
    command.add_argument("--person-format", choices=("csv", "parquet"), default="csv")

    _add_common_args(
        add(build_raw, "survey-csv", "fixed-width", "codebooks", "poverty", "output")
    )
    add(import_results, "build", "results").add_argument(
        "files", nargs="+", type=_named_path, metavar="SCENARIO=PATH"
    )
    command = add(import_columns, "build", "output")
    command.add_argument(
        "--baseline", default=Comparison.baseline, help="default: %(default)s"
    )
    command.add_argument("files", nargs="+", type=_named_path, metavar="SCENARIO=PATH")
    add(merge_results, "results", "output")
    _add_comparison_args(add(compare, "build", "results", "output"))
    _add_comparison_args(add(update_outcomes, "build", "results", "output"))
    add(report_scenarios, "build", "store", "output")
    add(drift, "build", "new-build", "output").add_argument(
        "--limit", type=float, default=DRIFT_THRESHOLD
    )
    _add_member_source_args(add(single_reform, "results")).add_argument(
        "--scenario", required=True
    )

    command = _add_member_source_args(
        _add_comparison_args(add(report, "results", "benchmark", "output"))
    )
    default_area = (Area.first_puma, Area.last_puma)
    command.add_argument(
        "--area", nargs=2, type=int, default=default_area, metavar=("FIRST", "LAST")
    )

    command = add(calibrate_weights, *PERSON_FILES, "controls", "output")
    default_bounds = (CalibrationLimits.lowest, CalibrationLimits.highest)
    command.add_argument(
        "--bounds",
        nargs=2,
        type=float,
        default=default_bounds,
        metavar=("LOWEST", "HIGHEST"),
    )
    command.add_argument(
        "--penalty",
        type=float,
        default=CalibrationLimits.penalty,
        help="default: %(default)s",
    )
    command.add_argument(
        "--replicates",
        action="store_true",
        help="also calibrate and write the 80 replicate weights",
    )

    command = _add_member_source_args(add(publish_table, "output"))
    command.add_argument(
        "--min-persons",
        type=int,
        default=MIN_PERSONS,
        metavar="N",
        help="default: %(default)s",
    )

    command = _add_common_args(
        add(state_study, *PERSON_FILES, "output"), state_required=True
    )
    command.add_argument("--results", metavar="PATH", help=PATH_HELP["results"])

    add(revise_survey, "survey", "revisions", "output")
    command = _add_common_args(add(refresh_units, *PERSON_FILES, "revisions", "output"))
    command.add_argument(
        "--build",
        metavar="PATH",
        help="start from this build, with its options and record numbers",
    )

    command = _add_rules_args(_add_comparison_args(add(stream, "landing", "output")))
    command.add_argument(
        "name", choices=STREAMS, metavar="NAME", help="one of: %(choices)s"
    )
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; without it, catch up and stop",
    )
    command.add_argument("--files-per-batch", type=int, metavar="N")
    for path in PERSON_FILES:
        command.add_argument(
            f"--{path}",
            metavar="PATH",
            help="needed by scenario-poverty and revised-units",
        )

    command = add(query)
    command.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    command.add_argument(
        "--tables", required=True, metavar="PATH", help="folder of the standard tables"
    )
    command.add_argument(
        "--output",
        metavar="PATH",
        help="new folder for the result; without it, a preview is printed",
    )
    command.add_argument("--format", choices=("csv", "parquet"), default="csv")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hearthline").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except (InputError, FileNotFoundError) as error:
        parser.exit(1, f"hearthline: {error}\n")


def _add_rules_args(command: ArgumentParser) -> ArgumentParser:
    group = command.add_argument_group("dependency rules")
    for rule in fields(DependencyRules):
        option = f"--{rule.name.replace('_', '-')}"
        group.add_argument(
            option,
            type=int,
            default=rule.default,
            metavar="N",
            help="default: %(default)s",
        )
    return command


def _add_member_source_args(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--build",
        metavar="PATH",
        help="output folder of build-units, whose units are used",
    )
    for path in PERSON_FILES:
        command.add_argument(
            f"--{path}",
            metavar="PATH",
            help="without --build, units are built anew from these",
        )
    return _add_rules_args(command)


def _add_common_args(
    command: ArgumentParser, state_required: bool = False
) -> ArgumentParser:
    command.add_argument(
        "--state",
        type=int,
        required=state_required,
        help="code of the one state to keep",
    )
    return _add_build_args(command)


def _add_build_args(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--tax-year",
        type=int,
        default=BuildOptions.tax_year,
        help="default: %(default)s",
    )
    command.add_argument(
        "--strict-roles",
        action="store_true",
        help="stop if anybody gets no filing role",
    )
    return _add_rules_args(command)


def _add_comparison_args(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--baseline", default=Comparison.baseline, help="default: %(default)s"
    )
    command.add_argument(
        "--reform", default=Comparison.reform, help="default: %(default)s"
    )
    return command


def _require_scenarios(spark: SparkSession, results_path: str, *wanted: str) -> None:
    """A scenario without results would count as no tax at all. On the command line it is most likely a typo."""
    found = get_scenario_names(read_results(spark, results_path))
    if missing := [name for name in wanted if name not in found]:
        raise InputError(
            f"{results_path} has no results for {', '.join(missing)}, only for: {', '.join(found)}"
        )


def _named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not (name and path):
        raise ArgumentTypeError(f"expected SCENARIO=PATH, not {text!r}")
    return name, path


def _get_person_paths(args: Namespace) -> PersonPaths:
    if missing := [f"--{name}" for name in PERSON_FILES if getattr(args, name) is None]:
        raise InputError(f"this job also needs {', '.join(missing)}")
    return PersonPaths(args.survey, args.relationships, args.poverty)


def _get_member_source(
    spark: SparkSession, args: Namespace
) -> PersonPaths | SavedBuild:
    return SavedBuild(spark, args.build) if args.build else _get_person_paths(args)


def _read_person_files(spark: SparkSession, args: Namespace) -> PersonFiles:
    return PersonFiles.read(spark, _get_person_paths(args))


def _rules(args: Namespace) -> DependencyRules:
    return DependencyRules(
        **{rule.name: getattr(args, rule.name) for rule in fields(DependencyRules)}
    )


def _options(args: Namespace) -> BuildOptions:
    return BuildOptions(args.state, args.tax_year, _rules(args), args.strict_roles)
