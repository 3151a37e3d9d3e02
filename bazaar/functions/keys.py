"""Dense surrogate keys 1..N in a fixed order, without a single-task sort.

A global ``row_number()`` over an unpartitioned window moves every row into
one task.  Here rows are split into sampled ranges of the sort order, and each
range is numbered in parallel from its starting offset.  The numbering equals
the global one, whatever the partitioning and however alike the sorted texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.ranking import with_global_position


def assign_dense_keys(df: DataFrame, order_by: Sequence[str], key: str) -> DataFrame:
    """Add ``key`` numbering rows 1..N by ``order_by`` ascending, nulls first.

    Rows equal in every ``order_by`` column take consecutive keys in an
    arbitrary order among themselves; callers pass every column so that only
    identical rows tie.
    """
    return with_global_position(df, [F.col(c).asc_nulls_first() for c in order_by], key)
