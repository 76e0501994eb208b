"""A key-to-value lookup shipped once to every executor and applied by a vectorised UDF.

This is the slow path next to a join. It is for naming few rows, such as a
top-k after aggregation: restrict the mapping to the keys of those rows first.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broadcast_lookup(mapping: DataFrame, key: str, value: str) -> Callable[[Column | str], Column]:
    """Broadcast ``mapping`` as a dict and return a function that looks keys up.

    Keys absent from the mapping, and null keys, give null. The whole mapping
    passes through the driver, so the caller bounds its size.
    """
    table = mapping.select(key, value).toArrow()
    entries = dict(zip(table.column(0).to_pylist(), table.column(1).to_pylist()))
    shared = mapping.sparkSession.sparkContext.broadcast(entries)
    value_type = mapping.schema[value].dataType

    @F.pandas_udf(value_type)
    def look_up(keys: pd.Series) -> pd.Series:
        found = shared.value
        return keys.map(lambda k: found.get(k) if k is not None else None)

    return lambda col: look_up(F.col(col) if isinstance(col, str) else col)
