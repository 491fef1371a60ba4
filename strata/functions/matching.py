"""Scoring one block of documents for one block of searches, inside a task."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle


def best_in_block(weights: pa.Table, searches: pa.Table, k: int, digits: int) -> pa.Table:
    """The ``k`` best documents of the block for every search, ties by id.

    ``weights`` has (term, id, weight) and ``searches`` (search, terms); returns
    (search, id, score) with scores rounded to ``digits``.
    """
    weights = weights.sort_by([("term", "ascending")]).combine_chunks()
    ids = pc.unique(weights["id"])
    ids = ids.take(pc.array_sort_indices(ids))
    docs = pc.index_in(weights["id"], value_set=ids).to_numpy()
    values = weights["weight"].to_numpy()
    runs = pc.run_end_encode(weights["term"].combine_chunks()) if len(weights) else None
    places = {}
    start = 0
    for term, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()) if runs else ():
        places[term] = slice(start, end)
        start = end
    found, hits, scores = [], [], []
    for i, terms in enumerate(searches["terms"].to_pylist()):
        held = [places[t] for t in terms if t in places]
        if not held:
            continue
        sums = np.bincount(np.concatenate([docs[h] for h in held]), np.concatenate([values[h] for h in held]))
        matches = np.flatnonzero(sums > 0)
        rounded = np.round(sums[matches], digits)
        if len(matches) > k:
            near = rounded >= np.partition(rounded, -k)[-k]
            matches, rounded = matches[near], rounded[near]
        best = np.argsort(-rounded, kind="stable")[:k]
        found.append(np.full(len(best), i))
        hits.append(matches[best])
        scores.append(rounded[best])
    none = [np.empty(0, np.int64)]
    return pa.table({"search": searches["search"].take(pa.array(np.concatenate(found or none), pa.int64())),
                     "id": ids.take(pa.array(np.concatenate(hits or none), pa.int64())),
                     "score": pa.array(np.concatenate(scores or none), pa.float64())})


# Ship this module's code with the jobs so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
