"""Streaming job definitions: the input topics, transformation and sink of each job."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from wiretally.schemas import SIDES
from wiretally.sources.packets import decode_packets
from wiretally.sources.topics import MessageSource
from wiretally.streaming import distinct, hosts, joins, validation, windows
from wiretally.streaming.outputs import (
    AlertSink,
    AppendSink,
    IncrementalUpsertSink,
    UpsertSink,
    DistinctCountSink,
    TopNSink,
    Sink,
    ChangelogSink,
)
from wiretally.streaming.settings import StreamSettings

# Maximum delay in seconds between sending and arrival for a message to be counted by send time.
MAX_DELAY = 600
STARTING_POSITIONS = ("beginning", "new")


@dataclass(frozen=True)
class Topics:
    """Provides the decoded input streams for one job."""

    feed: MessageSource
    settings: StreamSettings
    job: "StreamJob"
    folder: str

    def packets(self, side: str) -> DataFrame:
        """Return one side without a watermark, so state is never evicted."""
        return decode_packets(self._messages(side), side)

    def recent(self, side: str) -> DataFrame:
        """Return one side with a watermark on `received_at`, so old state is evicted."""
        messages = self._messages(side)
        if self.job.waits_for_silence:
            heartbeats = self.feed.clock(self.folder)
            messages = messages.unionByName(heartbeats, allowMissingColumns=True)
        watermark_delay = f"{self.settings.lateness} seconds"
        return decode_packets(
            messages.withWatermark("received_at", watermark_delay), side
        )

    def both(self, read_side: Callable[[str], DataFrame]) -> DataFrame:
        return read_side("src").unionByName(read_side("dst"))

    def grids(self) -> joins.SaltGrids:
        return joins.SaltGrids(self.settings.join_split, self.settings.busy_hosts)

    def _messages(self, side: str) -> DataFrame:
        return self.feed.messages(
            side, self.folder if side in self.job.new_only else None
        )


@dataclass(frozen=True)
class StreamJob:
    """Definition of a single streaming query.

    Attributes:
        table: Name of both the job and its result table.
        sides: Topics that the job reads.
        rows: Function that builds the streaming DataFrame.
        output: Sink that writes the result to the table.
        new_only: Topics for which a live source skips messages predating the job's first start.
        waits_for_silence: Whether the job needs heartbeats to emit rows while topics are idle.
        interval: Trigger interval in seconds when live; 0 triggers as soon as possible.
    """

    table: str
    sides: Sequence[str]
    rows: Callable[[Topics], DataFrame]
    output: Sink
    new_only: Collection[str] = ()
    waits_for_silence: bool = False
    interval: int = 0

    def starting(self, **overrides: str) -> "StreamJob":
        """Return a copy with starting positions overridden, e.g. `src="beginning", dst="new"`."""
        if not set(overrides) <= set(SIDES) or not set(overrides.values()) <= set(
            STARTING_POSITIONS
        ):
            raise ValueError(
                f"Each of {SIDES} starts at one of {STARTING_POSITIONS}, not as in {overrides}"
            )
        positions = dict.fromkeys(self.new_only, "new") | overrides
        return replace(
            self, new_only=[side for side, start in positions.items() if start == "new"]
        )


PACKETS_BY_PROTOCOL = StreamJob(
    "stream_query1",
    ["src"],
    lambda topics: windows.count_packets_by_protocol(topics.recent("src")),
    ChangelogSink(["start", "protocol"]),
    new_only=["src"],
)
TCP_BYTES = StreamJob(
    "stream_query2",
    ["src"],
    lambda topics: windows.sum_protocol_bytes(topics.recent("src")),
    ChangelogSink(["start"]),
    new_only=["src"],
)
PACKETS_PER_WINDOW = StreamJob(
    "stream_query3",
    ["src"],
    lambda topics: windows.count_packets_per_window(topics.recent("src")),
    ChangelogSink(["start"]),
    new_only=["src"],
)
LENGTH_STDDEV_BY_PORT = StreamJob(
    "stream_query4",
    ["src"],
    lambda topics: windows.compute_length_stddev_by_port(topics.recent("src")),
    ChangelogSink(["start", "src_port"]),
    new_only=["src"],
)
RELAY_JOIN = StreamJob(
    "stream_join",
    SIDES,
    lambda topics: joins.join_relay_packets(
        *map(topics.packets, SIDES), topics.grids()
    ),
    AppendSink(),
    new_only=["src"],
    interval=10,
)
RELAY_JOIN_WITHIN = StreamJob(
    "recent_relays",
    SIDES,
    lambda topics: joins.join_relay_packets_within(
        *map(topics.recent, SIDES), topics.grids()
    ),
    AppendSink(),
    interval=10,
)
UNANSWERED_PACKETS = StreamJob(
    "unanswered_packets",
    SIDES,
    lambda topics: joins.unanswered_packets(*map(topics.recent, SIDES)),
    AppendSink(),
    waits_for_silence=True,
    interval=10,
)
DISTINCT_SOURCES = StreamJob(
    "distinct_sources",
    ["src"],
    lambda topics: distinct.flag_new_values(
        topics.recent("src"), 10, ["protocol"], "ip"
    ),
    DistinctCountSink(["start", "end", "protocol"], "distinct_sources"),
)
DISTINCT_PROTOCOLS = StreamJob(
    "distinct_protocols",
    ["src"],
    lambda topics: distinct.flag_new_values(topics.recent("src"), 15, [], "protocol"),
    DistinctCountSink(["start", "end"], "distinct_protocols"),
)
APPROX_DISTINCT_SOURCES = StreamJob(
    "approx_distinct_sources",
    ["src"],
    lambda topics: windows.approx_distinct_sources(topics.recent("src")),
    UpsertSink(["start", "protocol"]),
)
TRAFFIC_BY_SENDING_TIME = StreamJob(
    "traffic_by_sending_time",
    ["src"],
    lambda topics: windows.traffic_by_sending_time(
        topics.packets("src"), MAX_DELAY, topics.settings.lateness
    ),
    UpsertSink(["start", "protocol"]),
)
MISTIMED_MESSAGES = StreamJob(
    "mistimed_messages",
    ["src"],
    lambda topics: validation.select_raw_messages(
        topics.packets("src").filter(~windows.is_on_time(MAX_DELAY))
    ),
    AppendSink(),
)
TOP_PORTS = StreamJob(
    "top_ports",
    ["dst"],
    lambda topics: windows.count_packets_by_port(topics.recent("dst")),
    TopNSink(["start", "place"], windows.rank_top_ports),
)
SOURCE_TOTALS = StreamJob(
    "source_totals",
    ["src"],
    lambda topics: hosts.source_totals(topics.packets("src")),
    IncrementalUpsertSink(["src_ip"]),
)
HOST_BALANCE = StreamJob(
    "host_balance",
    SIDES,
    lambda topics: hosts.host_balance(topics.both(topics.recent)),
    UpsertSink(["start", "ip"]),
)
FLOOD_ALERTS = StreamJob(
    "flood_alerts",
    ["dst"],
    lambda topics: hosts.detect_flood_candidates(topics.recent("dst")),
    AlertSink(["start", "dst_ip"]),
)
PACKET_ARCHIVE = StreamJob(
    "packet_archive",
    SIDES,
    lambda topics: validation.select_archive_columns(topics.both(topics.packets)),
    AppendSink(),
)
REJECTED_MESSAGES = StreamJob(
    "rejected_messages",
    SIDES,
    lambda topics: validation.rejected_messages(topics.both(topics.packets)),
    AppendSink(),
)
VALIDATION_STATUS_COUNTS = StreamJob(
    "message_verdicts",
    SIDES,
    lambda topics: validation.count_by_validation_status(topics.both(topics.packets)),
    UpsertSink(["side", "verdict"]),
)

WINDOW_JOBS = (
    PACKETS_BY_PROTOCOL,
    TCP_BYTES,
    PACKETS_PER_WINDOW,
    LENGTH_STDDEV_BY_PORT,
)
CORE_JOBS = (*WINDOW_JOBS, RELAY_JOIN)
ALL_JOBS = (
    *CORE_JOBS,
    RELAY_JOIN_WITHIN,
    UNANSWERED_PACKETS,
    DISTINCT_SOURCES,
    DISTINCT_PROTOCOLS,
    APPROX_DISTINCT_SOURCES,
    TRAFFIC_BY_SENDING_TIME,
    MISTIMED_MESSAGES,
    TOP_PORTS,
    SOURCE_TOTALS,
    HOST_BALANCE,
    FLOOD_ALERTS,
    PACKET_ARCHIVE,
    REJECTED_MESSAGES,
    VALIDATION_STATUS_COUNTS,
)

KNOWN_SOURCES = "known_sources"


def get_required_topics(jobs: Sequence[StreamJob]) -> list[str]:
    """Return the topics read by at least one of the jobs."""
    return [side for side in SIDES if any(side in job.sides for job in jobs)]


def build_known_sources_job(history: DataFrame) -> StreamJob:
    """Build the job that looks up source IPs in a stored `source_history` table."""
    return StreamJob(
        KNOWN_SOURCES,
        ["src"],
        lambda topics: hosts.join_source_history(topics.recent("src"), history),
        UpsertSink(["start", "src_ip"]),
    )
