"""Payment-code cleanup.

Feeds carry the same code in many spellings. Normalizing upper-cases the
code, strips leading and trailing space characters (tabs and other white
space stay), then replaces every ``CAS`` with ``CSH`` and then every ``CRD``
with ``CRE``. The replacement is unanchored, so ``CASH`` becomes ``CSHH`` and
is not cash, and a tab-padded code keeps its tab; both fall outside the cash
and card reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CASH = "CSH"
CARD = "CRE"
DISPUTED = "DIS"


def normalized_payment(col: str | Column = "payment_type") -> Column:
    """The normalized payment code; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    # Spark's trim removes the space character only, not tabs.
    cleaned = F.upper(F.trim(c))
    return F.replace(F.replace(cleaned, F.lit("CAS"), F.lit(CASH)), F.lit("CRD"), F.lit(CARD))


def payment_category(normalized: Column) -> Column:
    """``cash``, ``card``, ``disputed`` or ``other`` for a normalized code."""
    return (
        F.when(normalized == CASH, "cash")
        .when(normalized == CARD, "card")
        .when(normalized == DISPUTED, "disputed")
        .otherwise("other")
    )
