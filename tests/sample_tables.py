"""Folders of the sample tables, and rows as tuples for comparisons."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_DIR, "sf0.01")
TINY = os.path.join(DATA_DIR, "sf0.001")
ODD = os.path.join(DATA_DIR, "odd")


def rows(df, *cols):
    """Collected rows as tuples, in the given column order."""
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]
