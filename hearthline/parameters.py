"""Analysis parameters: dependency limits, geography and the scenarios to compare."""

from __future__ import annotations

from dataclasses import dataclass

BASELINE = "baseline"
DEFAULT_STATE = 42


@dataclass(frozen=True)
class DependencyRules:
    """Limits for dependent status and tax credit eligibility. Defaults are the 2020 federal values."""

    adult_age: int = 18
    student_max_age: int = 23
    income_limit: int = 4300
    eic_max_age: int = 23
    eic_max_children: int = 3
    ctc_max_age: int = 17
    elderly_above_age: int = 65


@dataclass(frozen=True)
class BuildOptions:
    """Options for building tax units.

    ``state`` filters persons to one state; ``None`` keeps all. With ``strict_roles``, a person without
    a filing role fails the build; otherwise their unit is rejected and reported.
    """

    state: int | None = None
    tax_year: int = 2018
    rules: DependencyRules = DependencyRules()
    strict_roles: bool = False


@dataclass(frozen=True)
class Area:
    """A reporting area, defined as an inclusive range of state-prefixed PUMA codes."""

    first_puma: int = 4203201
    last_puma: int = 4203211

    def __post_init__(self) -> None:
        if self.first_puma > self.last_puma:
            raise ValueError(
                f"the area range {self.first_puma}..{self.last_puma} is empty"
            )


@dataclass(frozen=True)
class Comparison:
    """The names of the baseline and reform scenarios to compare."""

    baseline: str = BASELINE
    reform: str = "reform_a"


DEFAULT_RULES = DependencyRules()
DEFAULT_OPTIONS = BuildOptions()
DEFAULT_AREA = Area()
DEFAULT_COMPARISON = Comparison()
