"""Bounded samples of training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of their id; all rows if there are no more.

    The same rows give the same sample, however they are partitioned.
    """
    share = size / max(1, rows.count())
    if share >= 1:
        return rows
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("sample")), 34)
    return rows.where(place < int(share * 2**30))


def sample_per_label(rows: DataFrame, id_col: str, label_col: str, size: int) -> DataFrame:
    """About ``size`` rows of each label, chosen by a hash of their id; all rows of a label that has no more.

    So a rare label is represented however many rows the others have.
    """
    counts = rows.groupBy(F.col(label_col).alias("counted_label")).agg(F.count(F.lit(1)).alias("label_rows"))
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("sample")), 34)
    chosen = (F.col(label_col) == F.col("counted_label")) & (place < F.lit(float(size)) / F.col("label_rows") * 2**30)
    return rows.join(F.broadcast(counts), chosen, "left_semi")
