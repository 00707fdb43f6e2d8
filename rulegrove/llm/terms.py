"""Lower-cased terms of whole text columns, with Arrow's own string functions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_terms(texts: pa.Array, separators: str) -> tuple[np.ndarray, pa.Array]:
    """The terms of each text, repeats included, and the row that each stands in.

    Terms are what the regular expression ``separators`` leaves between its
    matches.  Only A-Z is lower-cased.  A NULL text has no term.
    """
    parts = pc.split_pattern_regex(pc.ascii_lower(texts), separators)
    terms = parts.flatten()
    there = pc.not_equal(terms, "")
    return pc.list_parent_indices(parts).filter(there).to_numpy(), terms.filter(there)


def row_counts(rows: np.ndarray, codes: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, code and number of occurrences for each code found in a row."""
    found = pa.table({"row": rows, "code": codes}).group_by(["row", "code"]).aggregate([([], "count_all")])
    return found["row"].to_numpy(), found["code"].to_numpy(), found["count_all"].to_numpy()
