"""Which sets hold a shingle: rows that stay few where very many sets hold the same one.

Each batch of sets sends one row per distinct shingle, however many of its sets hold it. So a
shingle that a large share of all documents holds comes to its task once for each batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

POSTINGS = "shingle long, holder long, others array<long>"


def postings(names: np.ndarray, sets: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each distinct shingle of ``sets``: the first set that holds it, and the others if any."""
    shingles = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owners = np.repeat(names, [len(s) for s in sets])
    order = np.lexsort((owners, shingles))
    shingles, owners = shingles[order], owners[order]
    first, new = np.ones(len(order), bool), np.ones(len(order), bool)
    first[1:] = shingles[1:] != shingles[:-1]
    new[1:] = first[1:] | (owners[1:] != owners[:-1])
    more = np.concatenate(([0], np.cumsum(new & ~first)))[np.append(np.flatnonzero(first), len(order))]
    single = pa.array(more[1:] == more[:-1])
    others = pa.ListArray.from_arrays(pa.array(more, pa.int32()), pa.array(owners[new & ~first]), mask=single)
    return pa.RecordBatch.from_arrays([pa.array(shingles[first].view(np.int64)), pa.array(owners[first]), others], ["shingle", "holder", "others"])


def holders() -> Column:
    return F.explode(F.expr("concat(array(holder), coalesce(others, array()))"))
