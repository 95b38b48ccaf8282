"""Column expressions that normalise and parse strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OCTET_PATTERN = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4_PATTERN = rf"\A{OCTET_PATTERN}(\.{OCTET_PATTERN}){{3}}\z"


def upper_unicode(text: Column | str) -> Column:
    """Convert to upper case using full Unicode rules. The collation makes this independent of executor locale."""
    return F.upper(F.collate(text, "UNICODE")).cast("string")


def parse_number_before(text: Column | str, separator: str) -> Column:
    """Parse the text before the first ``separator`` as an unsigned decimal number, or return null if invalid."""
    prefix = F.substring_index(text, separator, 1)
    return F.when(prefix.rlike(r"\A\d+(\.\d+)?\z"), prefix.try_cast("double"))


def is_in_domain(host: Column, domain: str) -> Column:
    """Check whether a host is ``domain`` or one of its subdomains."""
    return (host == domain) | host.endswith(f".{domain}")


def ipv4_to_long(address: Column) -> Column:
    """Convert a dotted IPv4 address to a long. Invalid input, including whitespace or leading zeros, gives null."""
    octets = [
        F.substring_index(F.substring_index(address, ".", position), ".", -1)
        for position in (1, 2, 3, 4)
    ]
    a, b, c, d = (octet.try_cast("bigint") for octet in octets)
    return F.when(address.rlike(IPV4_PATTERN), ((a * 256 + b) * 256 + c) * 256 + d)
