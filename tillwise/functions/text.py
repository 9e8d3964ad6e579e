"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label that replaces an empty location in customer reports.
NOT_AVAILABLE = "Not Available"


def label_blank(c: Column | str, label: str = NOT_AVAILABLE) -> Column:
    """Replace exactly the empty string with ``label``; NULL and all other text stay."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == F.lit(""), F.lit(label)).otherwise(col)
