"""Point-in-time join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingmill.operators import ordered
from postingmill.workspace import materialize


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    key_col: str,
    time_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    Both sides must have ``key_col`` and ``time_col``. Ties on time go to the version with the greatest
    ``tiebreak_col``. Events with no matching version, or with a null key or time, get null version columns.

    Both sides are unioned into one timeline per key, so cost scales with the sum of their sizes, not the product.
    """
    value_cols = [
        name
        for name in versions.columns
        if name not in (key_col, time_col, tiebreak_col)
    ]
    version_rows = versions.dropna(subset=[key_col, time_col]).select(
        key_col,
        time_col,
        F.lit(False).alias("_is_event"),
        F.col(tiebreak_col).alias("_tie"),
        F.struct(*value_cols).alias("_version"),
    )
    event_rows = events.withColumns(
        {"_is_event": F.lit(True), "_tie": F.monotonically_increasing_id()}
    )
    timeline = materialize(
        event_rows.unionByName(version_rows, allowMissingColumns=True)
    )
    forward_filled = ordered.with_window_measures(
        timeline,
        [key_col],
        [time_col, "_is_event", "_tie"],
        _known=ordered.last_before(F.col("_version")),
    )
    return forward_filled.filter("_is_event").select(*events.columns, "_known.*")
