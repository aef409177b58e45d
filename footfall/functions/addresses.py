"""IPv4 helpers for the host field, which may also contain IPv6 addresses and hostnames."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_BITS = 32

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"
_DOTTED_QUAD_PATTERN = r"\A\d{1,3}(?:\.\d{1,3}){3}\z"


def address_number(host: Column) -> Column:
    """Convert a dotted-decimal IPv4 address to its 32-bit value; null for any other host."""
    octets = F.split(host, r"\.")
    ip_int = sum(F.get(octets, i).try_cast("bigint") * 256 ** (3 - i) for i in range(4))
    return F.when(host.rlike(_IPV4_PATTERN), ip_int)


def mask_host(host: Column) -> Column:
    """Mask a dotted-quad address to its /24 network and replace any other host with `-`."""
    network = F.concat(F.substring_index(host, ".", 3), F.lit(".0"))
    return F.when(host.rlike(_DOTTED_QUAD_PATTERN), network).otherwise("-")
