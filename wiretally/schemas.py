"""Schemas for flow records, CSV exports and packet messages."""

# Flow record columns retained after cleaning, using the flow exporter's column names.
FLOW_TYPES = {
    "flow_key": "string",
    "src_ip": "string",
    "src_port": "int",
    "dst_ip": "string",
    "proto": "int",
    "pktTotalCount": "bigint",
    "octetTotalCount": "bigint",
    "min_ps": "int",
    "max_ps": "int",
    "avg_ps": "double",
    "flowStart": "bigint",
    "flowEnd": "bigint",
    "flowDuration": "double",
    "min_piat": "double",
    "max_piat": "double",
    "flowEndReason": "int",
    "application_protocol": "string",
    "web_service": "string",
}
EPOCH_COLUMNS = ("flowStart", "flowEnd")

# Records with the same deduplication key describe one flow; the highest version is the latest.
FLOW_DEDUP_KEYS = ("flow_key", "flowStart")
FLOW_VERSION_COLUMNS = ("flowEnd", "pktTotalCount", "octetTotalCount")

# Statistics the exporter reports separately for the forward (f_) and backward (b_) directions.
DIRECTION_MEASURES = (
    "pktTotalCount",
    "octetTotalCount",
    "min_ps",
    "max_ps",
    "avg_ps",
    "std_dev_ps",
    "flowStart",
    "flowEnd",
    "flowDuration",
    "min_piat",
    "max_piat",
    "avg_piat",
    "std_dev_piat",
)
DETAIL_COLUMNS = (
    "std_dev_piat",
    *(f"{direction}_{measure}" for direction in "fb" for measure in DIRECTION_MEASURES),
)
RAW_FLOW_TYPES = FLOW_TYPES | dict.fromkeys(DETAIL_COLUMNS, "double")
RAW_FLOW_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RAW_FLOW_TYPES.items())

# Each CSV field is parsed as its column's type, except that epochs may have a fractional part.
FIELD_KINDS = RAW_FLOW_TYPES | dict.fromkeys(EPOCH_COLUMNS, "epoch")

# Date partition columns added during cleaning.
MONTH_PARTITION_COLUMNS = ("start_year", "start_month")
DAY_PARTITION_COLUMNS = (*MONTH_PARTITION_COLUMNS, "start_day_of_month")

# IP protocol numbers.
TCP = 6
UDP = 17

EXPORT_SCHEMA = "file_name string, delivered_at timestamp, content string"

CAPTURE_SCHEMA = (
    "packet_id bigint, sent_at timestamp, ip_version int, src_ip string, dst_ip string, "
    "src_port int, dst_port int, protocol string, length int"
)

# Every captured packet is published twice: its source to "src", its destination to "dst".
SIDES = ("src", "dst")
# Fields of a message's JSON payload, all encoded as strings.
PACKET_FIELDS = {
    side: (f"{side}_ip", f"{side}_port", "protocol", "length") for side in SIDES
}
MESSAGE_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, sent_at timestamp, received_at timestamp, "
    "value binary"
)
