"""Best row per key over a stream, as a change feed.

Cleaning keeps, for each key, the row whose other columns are smallest as
text (NULL last).  Over a stream the winner can change when a smaller row
arrives later.  ``best_row_changes`` keeps each key's current winner in
Spark's state store (distributed and checkpointed by key) and emits, for
every key whose winner changed in a micro-batch, a row with ``_sign`` −1
carrying the old winner (if any) and one with ``_sign`` +1 carrying the new
one.  Summing any measure weighted by ``_sign`` therefore maintains an
aggregate over the deduplicated rows, whatever the arrival order.

Keys share state entries by hash, because handing one entry to Python costs as
much as comparing several hundred rows there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: State entries among which the keys are dealt: some hundred keys each in a stream of ten million.
ENTRIES = 1 << 14


def _rank(values: Sequence) -> tuple:
    """Sort key of a row's other columns: ascending text, NULL last."""
    return tuple((v is None, "" if v is None else v) for v in values)


def _clean(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def best_row_changes(stream: DataFrame, keys: Sequence[str], entries: int = ENTRIES) -> DataFrame:
    """Change feed of the best row per ``keys`` (all columns text).

    A batch rewrites the state entries of its keys, so streams of far more than
    ten million keys need more ``entries``.  Their number stays for the life of a checkpoint."""
    keys = list(keys)
    columns = keys + [c for c in stream.columns if c not in keys]
    out_schema = StructType([StructField("_sign", IntegerType())] + [StructField(c, StringType()) for c in columns])
    state_schema = StructType([StructField(c, ArrayType(StringType())) for c in columns])
    names = pd.Index(out_schema.names)
    width = len(keys)

    def update(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        best = {row[:width]: row[width:] for row in zip(*state.get)} if state.exists else {}
        replaced = {}  # keys with a new winner, and the winner before this batch
        for pdf in batches:
            for row in pdf.to_numpy(object)[:, 1:].tolist():
                row = tuple(_clean(v) for v in row)
                key, row = row[:width], row[width:]
                held = best.get(key)
                if held is None or _rank(row) < _rank(held):
                    replaced.setdefault(key, held)
                    best[key] = row
        if not replaced:
            return
        state.update(tuple(list(column) for column in zip(*[key + row for key, row in best.items()])))
        rows = [(-1, *key, *old) for key, old in replaced.items() if old is not None]
        rows += [(1, *key, *best[key]) for key in replaced]
        yield pd.DataFrame(np.array(rows, dtype=object), columns=names)

    entry = F.pmod(F.xxhash64(*keys), F.lit(entries)).alias("_entry")
    return stream.select(entry, *columns).groupBy("_entry").applyInPandasWithState(
        update, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
