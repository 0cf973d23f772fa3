"""Which rows of a labelled table are kept out of training."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A fold from 0 to `folds` - 1 by the CRC-32 of the id's text; null ids are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)),
                      F.lit(0)).cast("int")
