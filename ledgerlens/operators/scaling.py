"""Robust scaling without centring: x * 1 / (q75 - q25), as FLOAT; 0 when the quartiles are equal.

A fit is a small DataFrame (network_name, column_name, q25, q75, scale) with one row per group and column, so it
can be stored, inspected and applied to other data.  Approximate fits use Spark's quantile sketch
(``percentile_approx``, combined map-side, bounded memory); exact fits take the value at rank ceil(p * n) via
distributed ranks.  Applying a fit turns its (bounded) rows into literal multipliers inside one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import epoch_seconds
from ledgerlens.functions.order_stats import discrete_quantiles

# 1 / relative error of the quartile sketch; rank error stays below 0.001 n.
SKETCH_ACCURACY = 2000
FIT_COLUMNS = ["network_name", "column_name", "q25", "q75", "scale"]
ALL_ROWS = "all"


def with_epoch_seconds(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace timestamp columns with whole epoch seconds (rounded down)."""
    return frame.withColumns({c: epoch_seconds(F.col(c)) for c in columns})


def _group(by: str | None) -> Column:
    return F.col(by) if by else F.lit(ALL_ROWS)


def _scale(q25: Column, q75: Column) -> Column:
    spread = q75 - q25
    return F.when(spread != 0, F.lit(1.0) / spread).otherwise(F.lit(0.0))


def fit_robust_scaler(
    frame: DataFrame, columns: Sequence[str], by: str | None = "network_name", exact: bool = False
) -> DataFrame:
    """Quartiles and multiplier of each column, per value of ``by`` (or over all rows when ``by`` is None).

    NULLs are not fitted.  The result has one row per (group, column).
    """
    group = _group(by).alias("network_name")
    if exact:
        long = frame.select(
            group,
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
            ).alias("cell"),
        ).select("network_name", "cell.column_name", "cell.v")
        quartiles = discrete_quantiles(long, ["network_name", "column_name"], "v", {"q25": 0.25, "q75": 0.75})
    else:
        wide = frame.groupBy(group).agg(
            *[
                F.percentile_approx(F.col(c).cast("double"), [0.25, 0.75], SKETCH_ACCURACY).alias(c)
                for c in columns
            ]
        )
        quartiles = wide.select(
            "network_name",
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("q")) for c in columns])).alias(
                "cell"
            ),
        ).select(
            "network_name",
            "cell.column_name",
            F.col("cell.q")[0].alias("q25"),
            F.col("cell.q")[1].alias("q75"),
        )
    return quartiles.select(*FIT_COLUMNS[:-1], _scale(F.col("q25"), F.col("q75")).alias("scale"))


def apply_robust_scaler(frame: DataFrame, fit: DataFrame, columns: Sequence[str], by: str | None = "network_name") -> DataFrame:
    """Multiply each column by its group's scale and cast to FLOAT; NULL stays NULL, as does an unfitted group.

    The fit is brought to the driver as literals: it holds one row per (group, column), a size fixed by the
    schema and the number of networks, never by the data volume.
    """
    rows = fit.select(*FIT_COLUMNS).collect()
    scales: dict[str, dict[str, float]] = {}
    for row in rows:
        scales.setdefault(row["column_name"], {})[row["network_name"]] = row["scale"]
    replaced = {}
    for c in columns:
        per_group = scales.get(c, {})
        value = F.col(c).cast("double")
        if by is None:
            expr = value * F.lit(per_group.get(ALL_ROWS))
        else:
            expr = None
            for group, scale in per_group.items():
                hit = F.col(by) == F.lit(group)
                expr = F.when(hit, value * F.lit(scale)) if expr is None else expr.when(hit, value * F.lit(scale))
            expr = expr if expr is not None else F.lit(None)
        replaced[c] = expr.cast("float")
    return frame.withColumns(replaced)


def robust_scale(
    frame: DataFrame, columns: Sequence[str], by: str | None = "network_name", exact: bool = False
) -> DataFrame:
    """Fit on ``frame`` and apply to it."""
    return apply_robust_scaler(frame, fit_robust_scaler(frame, columns, by, exact), columns, by)
