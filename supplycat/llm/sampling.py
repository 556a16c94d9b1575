"""Divide labelled documents into folds that don't depend on their order or number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))
