"""Symbol and name clean-up."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of any Unicode white space (spaces, tabs, no-break spaces).
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; Spark's ``trim`` only removes spaces."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_WHITESPACE, "")


def normalize_ticker(col: Column | str) -> Column:
    """Upper-case a symbol after stripping its edges, so ``" abc.sw\\t"`` becomes ``ABC.SW``."""
    return F.upper(strip_ws(col))
