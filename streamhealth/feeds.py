"""Definitions of the two feeds: their export schemas and each component's target tables."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum

# The only component that reports a software version and stores it in its facts.
VERSIONED_COMPONENT = "pillar"

# Component names become part of table names.
COMPONENT_PATTERN = "[a-z0-9_]+"
DETAIL_TABLE_PATTERN = "{component}_raw"

# The header name common to all feeds.
TIME_HEADER = "_time"


class Refused(ValueError):
    """Raised when an export can't be loaded. ``status`` is the code recorded in the load audit."""

    status: str


class InvalidComponentError(Refused):
    status = "bad_component"


class InvalidHeaderError(Refused):
    status = "bad_header"


class FieldType(Enum):
    """How a field is parsed; the value is the resulting Spark type."""

    TEXT = "string"
    WHOLE = "long"
    DECIMAL = "double"


@dataclass(frozen=True)
class Field:
    """A feed column and its accepted header names.

    A field with a ``default`` is optional: if a file omits it, every row gets the default.
    """

    column: str
    header_names: tuple[str, ...]
    kind: FieldType = FieldType.TEXT
    default: str | float | None = None


@dataclass(frozen=True)
class Feed:
    """A group of exports that share a schema and a type of fact table."""

    name: str
    fields: tuple[Field, ...]
    fact_table_pattern: str
    metric_name: str
    versioned_metric_name: str

    def fact_table(self, component: str) -> str:
        return self.fact_table_pattern.format(
            component=normalize_component_name(component)
        )

    def detail_table(self, component: str) -> str:
        return DETAIL_TABLE_PATTERN.format(
            component=normalize_component_name(component)
        )

    def metric_column(self, component: str) -> str:
        """Return the name of the percentage column in the component's fact table."""
        is_versioned = normalize_component_name(component) == VERSIONED_COMPONENT
        return self.versioned_metric_name if is_versioned else self.metric_name


def normalize_component_name(raw_name: str | None) -> str:
    """Validate a component name and return it in lowercase.

    Raises:
        InvalidComponentError: the name is missing or isn't valid as part of a table name.
    """
    name = (raw_name or "").lower()
    if not re.fullmatch(COMPONENT_PATTERN, name):
        raise InvalidComponentError(
            f"a component name must match {COMPONENT_PATTERN}, not {raw_name!r}"
        )
    return name


def list_components(table_names: Iterable[str], table_pattern: str) -> list[str]:
    """Extract the component names from the table names that match ``table_pattern``."""
    pattern = re.compile(table_pattern.format(component=f"({COMPONENT_PATTERN})"))
    return [match[1] for match in map(pattern.fullmatch, table_names) if match]


# Header names are set by the exporters; table and metric names are read by dashboards.
# Some availability exporters label their error counter SuccessCount, but it still counts errors.
AVAILABILITY = Feed(
    name="availability",
    fields=(
        Field("time_text", (TIME_HEADER,)),
        Field("title", ("title",)),
        Field("c_facility", ("cFacility",)),
        Field("c_region", ("cRegion",)),
        Field("host", ("host",)),
        Field("app_version", ("version",), default=""),
        Field("error_count", ("ErrorCount", "SuccessCount"), FieldType.WHOLE),
        Field("total_count", ("Total",), FieldType.WHOLE),
        Field("availability_pct", ("availability%",), FieldType.DECIMAL, default=0.0),
    ),
    fact_table_pattern="w_{component}_raw_streams_15m_a",
    metric_name="AVAILABILITY",
    versioned_metric_name="ERROR_FREE",
)
SUCCESS = Feed(
    name="success",
    fields=(
        Field("time_text", (TIME_HEADER,)),
        Field("c_region", ("cRegion",)),
        Field("host", ("host",)),
        Field("stream_id", ("streamID",), FieldType.WHOLE),
        Field("failures", ("Failures",), FieldType.WHOLE),
        Field("successes", ("Successes",), FieldType.WHOLE),
        Field("success_rate", ("successRate",), FieldType.DECIMAL, default=0.0),
    ),
    fact_table_pattern="rio_{component}_availability_15m_a",
    metric_name="SUCCESS_RATE",
    versioned_metric_name="SUCCESS_RATE",
)
FEEDS = {feed.name: feed for feed in (AVAILABILITY, SUCCESS)}
