"""Commit log for warehouse loads, based on compare-and-set in the catalog.

Committed loads have consecutive sequence numbers. A load that started after sequence number n
commits by adding the log partition for n + 1, which the catalog lets only one caller create. That
partition's directory holds the complete new state, so the commit is a single atomic step.

A load also registers itself as open before it writes anything. If another load commits its sequence
number while it is still open, it has lost the conflict, no matter how long it keeps writing. Only
the latest entry and the open loads are retained, so the cost of reading the log does not grow with
the number of loads.
"""

import json
import secrets
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column
from pyspark.sql import functions as F

from streamhealth.sinks.catalog import Catalog, partition_name, partition_values
from streamhealth.sources.files import read_small_file, write_small_file

LOG_TABLE = "load_log"

_ENTRY_SCHEMA = (
    "load_id long, marks map<string, long>, replaced map<string, array<string>>,"
    " replaced_by map<string, long>, state string, number long"
)
# A load ID is the target sequence number followed by a random token from this range, so concurrent
# loads never share a directory or a partition.
_TOKEN_RANGE = 10**10


@dataclass(frozen=True)
class LogEntry:
    """The commit metadata of a load.

    Attributes:
        marks: small progress counters maintained by jobs, such as a stream's last batch ID.
        replaced: per table, the partitions that this load replaces.
        replaced_by: per table, the latest load that replaced any of its rows.
    """

    load_id: int = 0
    marks: Mapping[str, int] = field(default_factory=dict)
    replaced: Mapping[str, Sequence[str]] = field(default_factory=dict)
    replaced_by: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class LogState:
    """A snapshot of the log: the ``last`` commit, open loads and committed sequence numbers."""

    last: LogEntry
    open_loads: Sequence[int]
    places: Sequence[int]

    @property
    def is_settled(self) -> bool:
        """Whether the partitions replaced by the latest load have been dropped."""
        return self.last.load_id not in self.open_loads

    @property
    def lost_loads(self) -> list[int]:
        latest_id = self.last.load_id
        return [
            load_id
            for load_id in self.open_loads
            if load_id != latest_id
            and get_sequence_number(load_id) <= get_sequence_number(latest_id)
        ]


def get_sequence_number(load_id: int) -> int:
    return load_id // _TOKEN_RANGE


class LoadLog:
    def __init__(self, catalog: Catalog) -> None:
        self._catalog = catalog
        self._last = LogEntry()
        if not catalog.exists(LOG_TABLE):
            log_dir = f"{catalog.location}/{LOG_TABLE}-{uuid.uuid4().hex}"
            catalog.create(
                LOG_TABLE, _ENTRY_SCHEMA, ["state", "number"], log_dir, "json"
            )
        self.folder = catalog.folder_of(LOG_TABLE)

    def state(self) -> LogState:
        latest_entry, (open_loads, sequence_numbers) = self._last, self._listing()
        while get_sequence_number(latest_entry.load_id) != (
            latest_number := max(sequence_numbers, default=0)
        ):
            try:
                entry_dir = self._catalog.folder_of(
                    LOG_TABLE, _published_partition_name(latest_number)
                )
                latest_entry = LogEntry(
                    **json.loads(
                        read_small_file(
                            self._catalog.spark, _entry_file_path(entry_dir)
                        )
                    )
                )
            except AnalysisException:
                if max(self._listing()[1]) == latest_number:
                    raise
            # An expired sequence number can be reclaimed, so check that this is still the latest.
            open_loads, sequence_numbers = self._listing()
        self._last = latest_entry
        return LogState(latest_entry, open_loads, sequence_numbers)

    def open(self, state: LogState) -> int | None:
        """Open a load after a finalized state. Return its ID, or None if the state is stale."""
        load_id = (
            get_sequence_number(state.last.load_id) + 1
        ) * _TOKEN_RANGE + secrets.randbelow(_TOKEN_RANGE)
        self._catalog.attach(LOG_TABLE, {_open(load_id): f"{self.folder}/open"})
        if not self.is_overtaken(load_id):
            return load_id
        self.close(load_id)
        return None

    def is_overtaken(self, load_id: int) -> bool:
        return max(self._listing()[1], default=0) >= get_sequence_number(load_id)

    def publish(self, entry: LogEntry) -> LogState | None:
        """Commit the entry at its sequence number. Return the new state, or None on a conflict."""
        entry_dir = f"{self.folder}/entries/{entry.load_id}"
        write_small_file(
            self._catalog.spark, _entry_file_path(entry_dir), json.dumps(asdict(entry))
        )
        if not self._catalog.claim(
            LOG_TABLE,
            _published_partition_name(get_sequence_number(entry.load_id)),
            entry_dir,
        ):
            return None
        # A load that stalled for several commits claims an expired sequence number but stays open.
        state = self.state()
        return None if entry.load_id in state.lost_loads else state

    def close(self, load_id: int) -> None:
        """Deregister an uncommitted load that has no partitions left in any table."""
        self._catalog.drop(LOG_TABLE, [_open(load_id)])

    def mark_settled(self, state: LogState) -> None:
        """Expire the earlier entries and remove the latest load from the open loads."""
        expired_partitions = map(_published_partition_name, sorted(state.places)[:-1])
        self._catalog.drop(LOG_TABLE, [*expired_partitions, _open(state.last.load_id)])

    def assert_intact(self, table_name: str, state: LogState) -> Column:
        """Return a subquery that raises if rows were replaced after ``state``, and is true if not."""
        replaced_by = F.max_by(F.col("replaced_by")[table_name], F.col("load_id"))
        is_intact = F.coalesce(replaced_by, F.lit(0)) <= state.last.load_id
        error_message = (
            f"rows of {table_name} were replaced after it was read; read it again"
        )
        entries_df = self._catalog.read(LOG_TABLE)
        return entries_df.agg(F.assert_true(is_intact, error_message).isNull()).scalar()

    def _listing(self) -> tuple[list[int], list[int]]:
        """Return the open load IDs and committed sequence numbers from a single catalog listing."""
        numbers_by_state: dict[str, list[int]] = {"open": [], "published": []}
        for partition_spec in map(
            partition_values, self._catalog.partitions(LOG_TABLE)
        ):
            numbers_by_state[partition_spec["state"]].append(
                int(partition_spec["number"])
            )
        return numbers_by_state["open"], numbers_by_state["published"]


def _open(load_id: int) -> str:
    return partition_name(state="open", number=load_id)


def _published_partition_name(place: int) -> str:
    return partition_name(state="published", number=place)


def _entry_file_path(entry_dir: str) -> str:
    return f"{entry_dir}/entry.json"
