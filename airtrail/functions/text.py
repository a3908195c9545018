"""String helpers for callsigns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX_LENGTH = 3


def callsign_prefix(callsign: Column | str, length: int = PREFIX_LENGTH) -> Column:
    """First ``length`` characters of the callsign with spaces trimmed.

    Only U+0020 is trimmed (tabs stay), no case folding is applied, a shorter
    callsign is kept whole, an all-space one gives '' and NULL stays NULL.
    """
    c = F.col(callsign) if isinstance(callsign, str) else callsign
    return F.substring(F.trim(c), 1, length)
