"""Classes of HTTP status codes."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, lit


class StatusRange(NamedTuple):
    """An inclusive range of status codes. A null status never matches."""

    low: int
    high: int

    def matches(self) -> Column:
        """Check whether the event's ``status`` is in this range."""
        return col("status").between(self.low, self.high)

    def may_be_in(self, message: Column) -> Column:
        """Build a cheap status pre-filter for raw JSON messages, with false positives but no false negatives.

        A status has the same first significant digit in any notation. Only a Unicode escape can hide it.
        """
        if not 0 < self.low <= self.high < 1000:
            return lit(True)
        leading_digits = "".join(
            sorted({str(code)[0] for code in range(self.low, self.high + 1)})
        )
        text = message.cast("string")
        return text.rlike(
            rf'"status"\s*+:\s*+"?[ +0.]*+[{leading_digits}]'
        ) | text.contains("\\u")

    def tally(self) -> Column:
        """Return an aggregate expression that counts the events in this range."""
        return count_if(self.matches())


SUCCESS = StatusRange(200, 299)
CLIENT_ERROR = StatusRange(400, 499)
SERVER_ERROR = StatusRange(500, 599)
ANY_ERROR = StatusRange(400, 599)
