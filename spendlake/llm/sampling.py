"""Bounded samples of labelled rows, for fitting classifiers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators.keyed import top_n_per_group
from spendlake.sources.tables import create_small_table

_OVERSAMPLE_ROWS = 50


def stratified_sample(
    df: DataFrame, label_col: str, label_counts: Mapping[str, int], size: int
) -> DataFrame:
    """Return the ``size`` rows per label with the lowest ``draw`` (a 64-bit hash), adding ``rank``.

    ``label_counts`` gives each label's row count. It sets a hash threshold that prefilters each
    label to about twice the sample size before ranking, so a dominant label causes no task skew.
    """
    fractions = [
        [label, (2 * size + _OVERSAMPLE_ROWS) / count]
        for label, count in label_counts.items()
    ]
    fractions_df = create_small_table(
        df.sparkSession, fractions, {label_col: "string", "share": "double"}
    )
    is_candidate = F.col("draw") / 2.0**64 + 0.5 <= F.col("share")
    candidates = (
        df.join(F.broadcast(fractions_df), label_col).filter(is_candidate).drop("share")
    )
    return top_n_per_group(candidates, [label_col], ["draw"], size, "rank")
