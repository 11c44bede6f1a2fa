"""Validation and parsing of IP addresses and ports from raw strings."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, split, substring_index, when

from wiretally.functions.numbers import parse_integer

MAX_PORT = 65_535

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"


def is_ipv4(address: Column) -> Column:
    """Return whether the address is dotted-decimal IPv4 without leading zeros; false for null."""
    return address.isNotNull() & address.rlike(_IPV4_PATTERN)


def is_port(text: Column) -> Column:
    """Return whether `text` is a valid port number of one to five digits."""
    return text.rlike(r"\A[0-9]{1,5}\z") & (text.try_cast("int") <= MAX_PORT)


def subnet_24(address: Column) -> Column:
    """Return the /24 subnet of an IPv4 address, and `other` for everything else."""
    subnet = concat(substring_index(address, ".", 3), lit(".0/24"))
    return when(is_ipv4(address), subnet).otherwise("other")


def fourth_octet(address: Column) -> Column:
    """Return the fourth octet as an integer, without validating the address."""
    return parse_integer(get(split(address, r"\."), 3))
