"""Test data builders. All data is synthetic, and much of it is intentionally malformed."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wiretally.schemas import RAW_FLOW_TYPES

APRIL_FIRST_EPOCH = 1_743_465_600
# 02:30 on the day New York skips that time for daylight saving.
DST_GAP_EPOCH = 1_741_487_400
RECORDING_START = datetime(2025, 5, 11, 23, 50, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}
_FLOW_SCHEMA = pa.schema(
    {name: _ARROW_TYPES[sql_type] for name, sql_type in RAW_FLOW_TYPES.items()}
)
_EXPORT_SCHEMA = pa.schema(
    {"file_name": pa.string(), "delivered_at": _TIMESTAMP_TYPE, "content": pa.string()}
)
_MESSAGE_SCHEMA = pa.schema(
    {
        "msg_partition": pa.int64(),
        "msg_offset": pa.int64(),
        "sent_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
        "value": pa.binary(),
    }
)
_CAPTURE_SCHEMA = pa.schema(
    {"packet_id": pa.int64(), "sent_at": _TIMESTAMP_TYPE}
    | dict.fromkeys(("src_ip", "dst_ip", "protocol"), pa.string())
    | dict.fromkeys(("ip_version", "src_port", "dst_port", "length"), pa.int32())
)

_HOSTS = [f"10.0.{octet % 3}.{octet}" for octet in range(12, 24)]
_INVALID_HOSTS = [
    *(
        "",
        "10.0.7",
        "10.0.0.300",
        "10.0.0.025",
        "10.0.0.25:8080",
        "::ffff:10.0.0.25",
        "fd00::1",
    ),
    *(
        " 10.0.0.18",
        "10.0.0. +19 ",
        "10.0.0.25.7",
        "10.0.0.99999999999",
        "10.0.0.20\n",
        None,
    ),
]


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema such as `name string, size int`."""
    column_types = dict(column.split() for column in schema.split(", "))
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in column_types.items()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_flows_df(spark: SparkSession, flows: Sequence[dict]) -> DataFrame:
    """Build a DataFrame of raw flows; missing columns default to null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(flows), _FLOW_SCHEMA))


def make_exports_df(spark: SparkSession, exports: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(exports), _EXPORT_SCHEMA))


def make_messages_df(spark: SparkSession, messages: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(_assign_partitions_and_offsets(messages), _MESSAGE_SCHEMA)
    )


def write_dataset(
    output_dir: Path, flows=(), exports=(), src=(), dst=(), captured=()
) -> str:
    tables = {
        "flow_records": (flows, _FLOW_SCHEMA),
        "flow_exports": (exports, _EXPORT_SCHEMA),
        "src_packets": (_assign_partitions_and_offsets(src), _MESSAGE_SCHEMA),
        "dst_packets": (_assign_partitions_and_offsets(dst), _MESSAGE_SCHEMA),
        "captured_packets": (captured, _CAPTURE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def timestamp_at(seconds: float) -> datetime:
    return RECORDING_START + timedelta(seconds=seconds)


def make_export(file_name: str, content: str, delivered: float = 0) -> dict:
    return {
        "file_name": file_name,
        "delivered_at": timestamp_at(delivered),
        "content": content,
    }


def message(
    side: str, seconds: float, ip="10.0.0.1", port="443", protocol="TCP", length="60"
) -> dict:
    """Build a message sent and received the given number of seconds after `RECORDING_START`."""
    packet = {
        f"{side}_ip": ip,
        f"{side}_port": port,
        "protocol": protocol,
        "length": length,
    }
    return {
        "sent_at": timestamp_at(seconds),
        "received_at": timestamp_at(seconds),
        "value": json.dumps(packet).encode(),
    }


def make_edge_case_flows() -> list[dict]:
    """Return flows with nulls, ties and boundary values; a third are duplicates of one row."""
    rng = random.Random(1)
    choice = rng.choice
    day_epochs = [
        APRIL_FIRST_EPOCH + day * 86_400
        for day in (-365, -31, 0, 1, 2, 3, 4, 14, 15, 30)
    ]
    flows = []
    for _ in range(900):
        start = choice([*day_epochs, *day_epochs, DST_GAP_EPOCH, 0]) + choice(
            [-11, -10, -1, 0, 0, 9, 10, 61, 3_595]
        )
        flow = {
            "flow_key": choice([f"key{rng.randrange(40)}", "", "Ž", "￿", "😀"]),
            "src_ip": choice(_HOSTS[:4] * 6 + _HOSTS + _INVALID_HOSTS),
            "src_port": choice([0, 80, 65_535, 65_536, -1]),
            "dst_ip": choice(_HOSTS * 2 + _INVALID_HOSTS),
            "proto": choice([6, 6, 17, 1]),
            "pktTotalCount": choice([0, 1, 2, 10, -2]),
            "octetTotalCount": choice([0, 45, 90, 91, 1_000, -400, 6_000_000_000]),
            "min_ps": choice([40, 1_500]),
            "max_ps": choice([40, 80, 1_500]),
            "avg_ps": choice([30.0] + [30.5, 800.0] * 200),
            "flowStart": start,
            "flowEnd": start + choice([-1, 0, 0, 1, 299, 300, 3_535, 86_400, 86_401]),
            "flowDuration": choice([-2.0, 0.0, 1.0, 1.5, 3.0, 1_800.0]),
            "min_piat": choice([0.0, 0.125, 0.5]),
            "max_piat": choice([0.5, 4.0]),
            "flowEndReason": choice([1, 2, 2, 3]),
            "application_protocol": choice(["HTTP", "HTTP", "http", "HTTP ", "DNS"]),
            "web_service": choice(
                ["Mail", "mail", " Mail", "Unknown", "", 'A, "b"', "￿", "😀"]
            ),
            "f_pktTotalCount": choice([0.0, 1.0, 5.0]),
            "b_pktTotalCount": choice([0.0, 1.0, 5.0]),
            "f_octetTotalCount": choice([0.0, 50_000.0, 100_000.0]),
            "b_octetTotalCount": choice([0.0, 5_000.0, 10_000.0]),
        }
        flows.append(
            {name: value for name, value in flow.items() if rng.random() > 0.06}
        )

    def make_flow(src_ip: str, dst_ip: str, seconds: int) -> dict:
        return {
            "src_ip": src_ip,
            "dst_ip": dst_ip,
            "flowStart": APRIL_FIRST_EPOCH + seconds,
            "proto": 47,
        }

    flows += [make_flow("scan20", f"target{n}", 7_200 + n) for n in range(20)]
    flows += [make_flow("scan19", f"target{n % 19}", 7_200 + n) for n in range(25)]
    flows += [make_flow("steady", "home", 30_000 * n) for n in range(10)]
    flows += [
        make_flow("just-steady", "home", 100 * n - 10 * (n % 2)) for n in range(11)
    ]
    flows += [make_flow("unsteady", "home", 100 * n - 11 * (n % 2)) for n in range(11)]
    flows += [make_flow("alone", "alone", 5)]
    flows += [dict(flows[0], src_ip=_HOSTS[0], flowStart=APRIL_FIRST_EPOCH)] * (
        len(flows) // 2
    )
    rng.shuffle(flows)
    return flows


def make_edge_case_exports() -> list[dict]:
    """Return CSV exports with varied headers and line endings, malformed rows and unusual file names."""
    header = "flow_key,src_ip,src_port,proto,octetTotalCount,flowStart,flowDuration,web_service"
    start = APRIL_FIRST_EPOCH
    standard_lines = [
        header,
        f"key1,10.0.0.20,80,17,100,{start},1.5,Mail",
        f"key1,10.0.0.20,80,17,200,{start}.999,1.5,Mail",
        "",
        f'new, 10.0.0.21 , 443 ,+6,6000000000,{start + 60},1e2,"A, ""b"""',
        "   ",
        f'"quoted","","7",6,1,{DST_GAP_EPOCH},.5,"{"long, " * 2_000}"',
        f"junk,10.0.0.22,-,6.0,15x0,{start},n/a,Žvar",
        f"large,10.0.0.22,2147483648,6,9223372036854775808,{start},1e999,back\\slash",
        'special,10.0.0.22,1,6,1,1.7434656e9,NaN,in"side',
        f"short,10.0.0.23,80,6,1,{start}",
        f"surplus,10.0.0.23,80,6,1,{start},1d,Mail,more,fields",
        f'cut,10.0.0.23,80,6,1,{start},2,"open, quote',
        ",,,,,,,",
        "undated,10.0.0.24,80,6,1,,2,Mail",
    ]
    reordered_lines = [
        'max_ps,"flowStart",note,flow_key,f_min_ps,pktTotalCount,nothing',
        f"1500,{start},x,key1,1,2147483647,",
        f"40,{start},5,key2,x,2147483648,",
        "40,-1.5,5,early,1.,-3,",
        "",
    ]
    return [
        make_export("a.csv", "\n".join(standard_lines)),
        make_export("a again.csv", "\n".join(standard_lines), delivered=-86_400),
        make_export("b.csv", "\r\n".join(reordered_lines)),
        make_export(
            "_hidden/../{x}*+%41:é.csv",
            f"flow_key,flowStart\nkey2,{start}\n",
            delivered=1e-6,
        ),
        make_export("流量" * 40 + ".csv", f"flow_key,flowStart\nfar,{start}\n"),
        make_export("empty.csv", ""),
        make_export("header.csv", header + ",only_named\n"),
    ]


def make_edge_case_messages(side: str) -> list[dict]:
    """Return 30 minutes of topic messages with boundary timestamps, floods and malformed payloads.

    The data is skewed: one host accounts for about a third of the messages.
    """
    rng = random.Random(side)
    choice = rng.choice
    malformed_payloads = [
        None,
        b"",
        b"{}",
        b"[]",
        b"null",
        b"5",
        b"plain text",
        b'{"protocol": "TCP", "len',
    ]
    malformed_payloads += [
        b'{"protocol": "TCP"} x',
        b'[{"protocol": "TCP"}]',
        b'{"protocol": "\xff"}',
    ]
    malformed_payloads += [b'{"length":7,"more":{"a":[1.50]},"protocol":"T\\u0043P"}']
    malformed_payloads += [b'{"protocol": "TCP"},{}]', b'{"protocol": "TCP"},null]}']
    messages = []
    for _ in range(500):
        seconds = choice([0, 10, 20, 30, 60, 600, 1_200, 1_790]) + choice(
            [0, 0, 1e-6, -1e-6, 5, 10, 15]
        )
        record = message(
            side,
            seconds,
            ip=choice([_HOSTS[0], choice(_HOSTS), choice(_HOSTS + _INVALID_HOSTS)]),
            port=choice(
                ["443", "0443", 443, "53", "80", "8080", "65536", "000080", "", None]
            ),
            protocol=choice(["TCP", "TCP", "UDP", "tcp", "TCP ", "", None]),
            length=choice(
                ["60", "60", 74, " 74", "74.0", "1e2", "x", "", "NaN", "1e999", None]
            ),
        )
        record["sent_at"] -= timedelta(
            seconds=choice([0, 0, 0, 10, 10.5, 600, -600, 600.001, -3_600])
        )
        if rng.random() < 0.1:
            record["value"] = choice(malformed_payloads)
        messages.append(record)
    for seconds, num_packets in (
        (0, 20),
        (300, 4),
        (310, 20),
        (320, 99),
        (900, 19),
        (1_810, 25),
    ):
        messages += [
            message(side, seconds + n % 10, ip=f"flooded-{side}")
            for n in range(num_packets)
        ]
    rng.shuffle(messages)
    return messages


def make_edge_case_packets() -> list[dict]:
    """Return packets with ties, nulls, gaps at timeout boundaries and borderline port scans."""
    rng = random.Random(2)
    choice = rng.choice

    def make_packet(
        seconds: float, src: tuple, dst: tuple, protocol: str = "TCP"
    ) -> dict:
        endpoint_fields = dict(
            zip(("src_ip", "src_port", "dst_ip", "dst_port"), (*src, *dst))
        )
        length = choice([None, 0, 60, 2**31 - 1])
        return dict(
            endpoint_fields,
            sent_at=timestamp_at(seconds),
            ip_version=4,
            protocol=protocol,
            length=length,
        )

    packets, endpoints = [], [
        (ip, port) for ip in ("10.0.0.1", " 10.0.0.1", "é") for port in (0, 443)
    ]
    for _ in range(700):
        seconds = choice([0, 60, 120, 181, 241]) + choice(
            [0, 0, 1e-6, -1e-6, 0.0015, 4.999999, 5]
        )
        packet = make_packet(
            seconds,
            choice(endpoints),
            choice(endpoints),
            choice(["TCP", "tcp", 'T"\\é']),
        )
        packet["ip_version"] = choice([4, 4, 6, None])
        packets.append(
            packet | {choice(["src_ip", "dst_port", "protocol", *"unchanged"]): None}
        )
    for step in range(130):
        packets.append(
            make_packet(30 * step + 2, *rng.sample([("long", 1), ("lived", 2)], 2))
        )
    for scanner, scan_duration in (("on-time", 60), ("too-slow", 60.000001)):
        for port, seconds in enumerate([*range(19), scan_duration, 500]):
            packets += [
                make_packet(570 + seconds, (scanner, src_port), ("target", port))
                for src_port in (7, 8)
            ]
            packets += [make_packet(571 + seconds, ("target", port), (scanner, 7))] * (
                port % 9 == 2
            )
    packets += [make_packet(0, ("self", 5), ("self", port)) for port in range(25)]
    rng.shuffle(packets)
    return [{"packet_id": 2**40 + i, **record} for i, record in enumerate(packets)]


def _assign_partitions_and_offsets(messages: Sequence[dict]) -> list[dict]:
    """Assign messages round-robin to two partitions, with non-contiguous offsets."""
    return [
        {"msg_partition": i % 2, "msg_offset": 1_000 * (i // 2), **record}
        for i, record in enumerate(messages)
    ]
