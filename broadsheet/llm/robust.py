"""Minimum covariance determinant estimates for any number of groups at once, with built-ins only.

The estimate is the mean and covariance of the share of a group that is most concentrated. It is found by concentration
steps (Rousseeuw and Van Driessen 1999) from the coordinate-wise median. The identity is added to each covariance, which
keeps it invertible where most vectors agree in a coordinate (Boudt et al. 2020).
"""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.operators.skew import lookup_join
from broadsheet.staging import Pinned, checkpoint_and_measure

# Coordinates are multiples of 1 / _GRID, so their sums are exact in any order and a median sees few distinct values.
_GRID_RESOLUTION = 64
_BINS_PER_DOUBLING = 8
_MASS_SCALE = 1 << 24


def chi_square_quantile(probability: float, freedom: int) -> float:
    """By the approximation of Wilson and Hilferty."""
    return freedom * _wilson_hilferty_distribution(freedom).inv_cdf(probability) ** 3


def with_robust_distances(
    rows: DataFrame,
    keys: Sequence[str],
    vector: Column,
    dimensions: int,
    support: float = 0.75,
    prior_rows: int = 24,
    tolerance: float = 0.01,
    max_steps: int = 30,
    weights: Column | None = None,
    mass: Column | None = None,
) -> DataFrame:
    """``rows`` with the squared Mahalanobis ``distance`` of each ``vector`` from the estimate for its ``keys``.

    A small group leans on its parent, the group without the last key, and so on up to all rows together. The parent's
    estimate counts as ``prior_rows`` inner vectors at first and fades as the group grows, so nothing jumps at any size.
    If all rows together are few, their covariance is widened instead. The distance is null for a null vector.

    ``mass`` is how much a row counts in estimates, 1 by default. ``weights`` is an array that scales each coordinate of
    a row's offset from the center; estimates ignore it.

    A step is one aggregation over all vectors, so a large group is no burden: moments are summed for thin shells of
    distance, and the shells are taken from the inside until they hold ``support`` of the group. Steps end once no log
    determinant changes by more than ``tolerance``.
    """
    on_grid = F.transform(
        vector, lambda x: F.rint(x * _GRID_RESOLUTION) / _GRID_RESOLUTION
    ).alias("x")
    names = [
        F.to_json(F.struct(F.lit(n).alias("depth"), *keys[:n]))
        for n in range(len(keys) + 1)
    ]
    lineage = zip(names, [F.lit(None).cast("string"), *names])
    groups = F.inline(
        F.array(
            *(
                F.struct(own.alias("group"), parent.alias("parent"))
                for own, parent in lineage
            )
        )
    )
    points = rows.select(
        on_grid, (F.lit(1.0) if mass is None else mass).alias("mass"), groups
    ).where("x IS NOT NULL")

    median = _array_expr(
        f"percentile(x[{{i}}], 0.5, ceil(mass * {_MASS_SCALE}))", dimensions
    ).alias("center")
    identity = _matrix_expr("double({i} = {j})", dimensions)
    start = {"scatter": identity, "precision": identity, "log_det": F.lit(math.inf)}
    estimates = checkpoint_and_measure(
        points.groupBy("group", "parent").agg(median).withColumns(start)
    )
    for _ in range(max_steps):
        moments = _compute_inlier_moments(
            points, estimates, dimensions, support, prior_rows
        )
        estimates = checkpoint_and_measure(
            _update_estimates(moments, estimates, dimensions, prior_rows),
            moving=f"change > {tolerance}",
        )
        if not estimates.counts["moving"]:
            break

    # The inner share of a normal distribution has a smaller covariance than the whole, by this factor.
    reach = chi_square_quantile(support, dimensions)
    shrinkage = (
        _wilson_hilferty_distribution(dimensions + 2).cdf(
            math.cbrt(reach / (dimensions + 2))
        )
        / support
    )
    weights = _array_expr("1D", dimensions) if weights is None else weights
    placed = rows.select(
        F.struct("*").alias("row"),
        names[-1].alias("group"),
        on_grid,
        weights.alias("weights"),
    )
    measured = lookup_join(
        placed, estimates.select("group", "center", "precision"), ["group"], "left"
    )
    return measured.select(
        "row.*",
        (_squared_mahalanobis(dimensions, weighted=True) * shrinkage).alias("distance"),
    )


def _compute_inlier_moments(
    points: DataFrame, estimates: Pinned, d: int, support: float, prior_rows: int
) -> DataFrame:
    """For each group, the mass and the mean moments of its ``inner`` vectors, and the mass of its ``prior``."""
    shell = F.floor(F.log2(_squared_mahalanobis(d) + 1e-3) * _BINS_PER_DOUBLING).alias(
        "shell"
    )
    moments = {f"s{i}": f"x[{i}]" for i in range(d)}
    moments |= {f"s{i}_{j}": f"x[{i}] * x[{j}]" for j in range(d) for i in range(j + 1)}
    shells = (
        lookup_join(
            points,
            estimates.select("group", "center", "precision", "log_det"),
            ["group"],
        )
        .groupBy("group", "parent", "log_det", shell)
        .agg(
            F.sum("mass").alias("n"),
            *(
                F.expr(f"sum(mass * {term}) AS {name}")
                for name, term in moments.items()
            ),
        )
    )
    group = Window.partitionBy("group")
    size = F.sum("n").over(group)
    through = F.sum("n").over(group.orderBy("shell"))
    prior = F.when(F.isnull("parent"), 0.0).otherwise(
        prior_rows * F.exp(-size / (2 * prior_rows))
    )
    wanted = support * (size + prior) - prior - through + F.col("n")
    taken = shells.withColumns(
        {
            "prior": prior,
            "share": F.greatest(F.least(wanted / F.col("n"), F.lit(1)), F.lit(0)),
        }
    )
    means = (
        F.expr(f"coalesce(try_divide(sum(share * {s}), sum(share * n)), 0) AS {s}")
        for s in moments
    )
    return taken.groupBy("group", "parent", "log_det", "prior").agg(
        F.expr("sum(share * n) AS inner"), *means
    )


def _update_estimates(
    moments: DataFrame, before: Pinned, d: int, prior_rows: int
) -> DataFrame:
    """Each group's moments under a normal-inverse-Wishart prior, which is its parent's estimate of the step before."""
    parents = before.select(
        *map(
            F.expr,
            ["`group` AS parent", "center AS prior_center", "scatter AS prior_scatter"],
        )
    )
    joined = lookup_join(moments, parents, ["parent"], "left").withColumns(
        {
            "pull": F.col("prior") / prior_rows,
            "ridge": F.expr(f"1 + if(parent IS NULL, pow({prior_rows} / inner, 2), 0)"),
            "gap": _array_expr("coalesce(prior_center[{i}] - s{i}, 0)", d),
        }
    )
    own = "s{low}_{high} - s{i} * s{j} + ridge * int({i} = {j}) + pull / (pull + inner) * gap[{i}] * gap[{j}]"
    scatter = f"(inner * ({own}) + prior * coalesce(prior_scatter[{{i}} * {d} + {{j}}], 0)) / (inner + prior)"
    inverted = joined.withColumn("scatter", _matrix_expr(scatter, d)).withColumn(
        "swept", _invert_scatter_matrix(d)
    )
    return inverted.select(
        "group",
        "parent",
        _array_expr("s{i} + pull / (pull + inner) * gap[{i}]", d).alias("center"),
        "scatter",
        F.expr("transform(swept.m, entry -> -entry) AS precision"),
        "swept.log_det",
        F.expr("abs(log_det - swept.log_det) AS change"),
    )


def _invert_scatter_matrix(d: int) -> Column:
    """Gauss-Jordan sweeps of ``scatter``: its negated inverse ``m`` and its ``log_det``."""
    pivot = f"s.m[k * {d} + k]"
    row = f"int(e div {d})"
    column = f"e % {d}"
    return F.expr(f"""
        aggregate(sequence(0, {d - 1}), named_struct('m', scatter, 'log_det', 0D), (s, k) -> named_struct(
            'm', transform(s.m, (entry, e) -> CASE
                WHEN {row} = k AND {column} = k THEN -1 / entry
                WHEN {row} = k OR {column} = k THEN entry / {pivot}
                ELSE entry - s.m[{row} * {d} + k] * s.m[k * {d} + {column}] / {pivot} END),
            'log_det', s.log_det + ln({pivot})))""")


def _squared_mahalanobis(d: int, weighted: bool = False) -> Column:
    offsets = [
        f"(x[{i}] - center[{i}])" + (f" * weights[{i}]" if weighted else "")
        for i in range(d)
    ]
    pairs = ((i, j) for j in range(d) for i in range(j + 1))
    products = (
        f"{2 - (i == j)} * precision[{i * d + j}] * {offsets[i]} * {offsets[j]}"
        for i, j in pairs
    )
    return F.expr(" + ".join(products))


def _array_expr(entry: str, d: int) -> Column:
    return F.expr(f"array({', '.join(entry.format(i=i) for i in range(d))})")


def _matrix_expr(entry: str, d: int) -> Column:
    """A square matrix as one array, row after row."""
    entries = (
        entry.format(i=i, j=j, low=min(i, j), high=max(i, j))
        for i in range(d)
        for j in range(d)
    )
    return F.expr(f"array({', '.join(entries)})")


def _wilson_hilferty_distribution(freedom: int) -> NormalDist:
    """About the distribution of the cube root of a chi-square variable divided by its degrees of freedom."""
    return NormalDist(1 - 2 / (9 * freedom), math.sqrt(2 / (9 * freedom)))
