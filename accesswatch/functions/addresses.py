"""Strict IPv4 and CIDR parsing: four octets from 0 to 255, without leading zeros, spaces or ports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    split,
    substring_index,
    when,
)

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ADDRESS = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_PREFIX_LENGTH = r"(?:3[0-2]|[12]?[0-9])"
_ADDRESS_BITS = 32


def is_ipv4(text: Column) -> Column:
    """Check whether the entire string is a valid IPv4 address."""
    return text.rlike(rf"\A{_ADDRESS}\z")


def is_cidr(text: Column) -> Column:
    """Check whether the string is valid CIDR notation with a prefix length from 0 to 32."""
    return text.rlike(rf"\A{_ADDRESS}/{_PREFIX_LENGTH}\z")


def ipv4_number(text: Column) -> Column:
    """Convert an IPv4 address to its unsigned 32-bit value, or null if it is invalid."""
    octets = split(text, r"\.")
    return when(
        is_ipv4(text), sum(octets[i].cast("bigint") * 256 ** (3 - i) for i in range(4))
    )


def leading_bits(address: Column, prefix_length: Column) -> Column:
    """Return the network prefix (the first ``prefix_length`` bits) of a numeric address."""
    return call_function("shiftright", address, _ADDRESS_BITS - prefix_length)


def subnet_24(address: Column) -> Column:
    """Return the /24 subnet of a valid address, e.g. ``10.1.7.0/24``."""
    return concat(substring_index(address, ".", 3), lit(".0/24"))
