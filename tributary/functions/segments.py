"""Customer segments used by the spend reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.functions.casts import whole_number

# Age band labels as the reports print them, youngest first, with the upper
# bound (exclusive) of each band; the last band has no upper bound.
AGE_BANDS = (("less Than 25", 25), ("25 to 40", 40), ("more than 40", None))


def age_band(age_text: Column | str) -> Column:
    """Band a text age: below 25, below 40, else 40 and over; NULL age gives NULL.

    The age is the trimmed text of digits with any fraction dropped, so
    "27.0" and " 33 " are valid and "unknown" or an empty string are not.
    """
    age = whole_number(age_text)
    expr = None
    for label, upper in AGE_BANDS:
        cond = age < upper if upper is not None else age.isNotNull()
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
