"""Declarative specifications for source tables and their cleaning rules."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from smeltery.functions.missing import PLACEHOLDERS
from smeltery.functions.parsing import YEAR_ZERO

UNKNOWN = "Unknown"
MISSING_LIST_DEFAULT = "Not available"
GRAINS = ("year", "month", "day")


@dataclass(frozen=True)
class Defaults:
    """Columns grouped by the type of default used to fill their missing values.

    If a column appears in two groups, the later group takes precedence. Columns in ``lists`` may be
    arrays or lists serialized as strings.
    """

    dates: Sequence[str] = ()
    floats: Sequence[str] = ()
    integers: Sequence[str] = ()
    strings: Sequence[str] = ()
    booleans: Sequence[str] = ()
    lists: Sequence[str] = ()
    missing_date: str = YEAR_ZERO

    @property
    def scalars(self) -> dict[str, str | float | int | bool]:
        """The default value for each non-list column."""
        return {
            **dict.fromkeys(self.dates, self.missing_date),
            **dict.fromkeys(self.floats, 0.0),
            **dict.fromkeys(self.integers, 0),
            **dict.fromkeys(self.strings, UNKNOWN),
            **dict.fromkeys(self.booleans, False),
        }


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Configuration for transforming one source table from bronze to silver.

    Attributes:
        name: The table name used in reports and for its Parquet extract.
        export: The bronze file or directory name; the extension determines the format.
        date_column: The column whose year, month and day partition the silver table.
        columns: Ordered column names and SQL types. Leave empty to use the source schema.
        required: Columns that must have a value; rows missing one are dropped.
        defaults: Fill values for missing data.
        casts: Type overrides for columns whose silver type differs from the declared type.
        derived: Additional columns, defined as SQL expressions over the source columns.
        dropped: Columns excluded from the silver table.
        date_label: The suffix for the date part columns. Defaults to ``date_column``.
        leading_partitions: Partition columns that precede the date partitions.
        placeholders: Strings that represent a missing value in this source.
        multiline: Whether a CSV or JSON record may span lines. If not, the export has one record
            per line, and Spark can split a large file across tasks.
        journaled: Columns whose old and new values are recorded on every change to the silver
            table, so that downstream tables can be updated incrementally.
        allowed: Allowed values per string column. Variant spellings are normalized, and rows
            with any other value are rejected. Missing values are accepted.
        references: Foreign key columns, mapped to the table whose stored ids they must match.
        year_zero_dates: Whether unparseable partition dates default to year zero like missing ones.
    """

    name: str
    export: str
    date_column: str
    columns: Mapping[str, str] = field(default_factory=dict)
    required: Sequence[str] = ()
    defaults: Defaults = Defaults()
    casts: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    dropped: Sequence[str] = ()
    date_label: str | None = None
    leading_partitions: Sequence[str] = ()
    placeholders: Sequence[str] = PLACEHOLDERS
    multiline: bool = True
    journaled: Sequence[str] = ()
    allowed: Mapping[str, Sequence[str]] = field(default_factory=dict)
    references: Mapping[str, str] = field(default_factory=dict)
    year_zero_dates: bool = False

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> "TableSpec":
        """Build a spec from parsed JSON or YAML whose keys are the attribute names."""
        return cls(**{**config, "defaults": Defaults(**config.get("defaults", {}))})

    @property
    def is_validated(self) -> bool:
        """Whether the table has any optional validation rules, and therefore a quarantine."""
        return bool(self.allowed or self.references or self.year_zero_dates)

    @property
    def silver_name(self) -> str:
        """The silver table name, which is the export name without its extension."""
        return self.export.rpartition(".")[0]

    @property
    def raw_columns(self) -> dict[str, str]:
        """The source column names and types. CSV is untyped, so all its columns are strings."""
        if self.export.endswith(".csv"):
            return dict.fromkeys(self.columns, "string")
        return dict(self.columns)

    @property
    def silver_types(self) -> dict[str, str]:
        """The type of each declared column after cleaning."""
        return {**self.columns, **self.casts}

    @property
    def date_parts(self) -> list[str]:
        """The names of the year, month and day columns."""
        return [f"{grain}_{self.date_label or self.date_column}" for grain in GRAINS]

    def partition_columns(self, grain: str = "day") -> list[str]:
        """Return the silver table's partition columns at year, month or day grain."""
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
        return [*self.leading_partitions, *self.date_parts[: GRAINS.index(grain) + 1]]


def apply_rules(
    specs: Iterable[TableSpec], rules: Mapping[str, Mapping]
) -> list[TableSpec]:
    """Return the specs with attribute overrides from a parsed rules file, keyed by table name."""
    by_name = {spec.name: spec for spec in specs}
    parents = {
        name for rule in rules.values() for name in rule.get("references", {}).values()
    }
    if unknown := sorted({*rules, *parents} - by_name.keys()):
        raise ValueError(f"the rules name unknown tables: {', '.join(unknown)}")
    return [replace(spec, **rules.get(name, {})) for name, spec in by_name.items()]


@dataclass(frozen=True)
class ForeignKey:
    """A child table column that references the ``id`` of a parent table."""

    child: TableSpec
    column: str
    parent: TableSpec


@dataclass(frozen=True, eq=False)
class Feed:
    """A raw feed of records arriving between full exports, with no silver table of its own."""

    name: str
    raw_columns: Mapping[str, str]
    multiline: bool = True

    @property
    def export(self) -> str:
        """The name of the feed's bronze directory."""
        return f"{self.name}.parquet"
