"""Sample a corpus to match target token shares across source, language, topic or any other columns jointly.

Iterative proportional fitting (raking) assigns a factor to each class of each column. A document's sampling probability
is the product of its class factors, capped at 1. The factors are rescaled one column at a time until all targets are
met. Fitting only needs the token total of each *cell*, an observed combination of classes. Targets, cells and factors
are stored as tables, so high-cardinality columns are supported.

A cell with probability 1 is saturated and cannot contribute more tokens. A class below its target is therefore scaled
by the growth required of its unsaturated (``free``) tokens. This never overshoots, and saves many iterations when small
classes are sampled almost entirely.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    shiftrightunsigned,
    when,
    xxhash64,
)

from stationflow.llm.runtime import pack_columns, unpack_columns
from stationflow.operators.joins import look_up
from stationflow.sources.workspace import materialize, working_folder

# Target token share for each value of a column, keyed by the value as a string (None for null). Either a mapping or a
# ``value, share`` DataFrame with one row per value. Unlisted values are pooled into one extra class, which gets the
# remaining share.
type Shares = Mapping[str | None, float] | DataFrame
type Targets = Mapping[str, Shares]
# One DataFrame of classes per class column in the cells table, keyed by the name of their shared join key.
type _Margins = dict[str, DataFrame]

LOCAL_CELLS = 500_000
_TOLERANCE = 1e-7
_MAX_SWEEPS = 500
_OTHERS = "others"
_NOTABLE_MISS = 1e-4

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Fitted raking factors. ``miss`` is the maximum absolute deviation of a class's expected share from its target.

    ``log_factors`` holds a working table per column, and ``other_log_factors`` the fallback for values not in it.
    """

    targets: Targets
    log_factors: Mapping[str, DataFrame]
    other_log_factors: Mapping[str, float]
    miss: float

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add or replace ``probability`` and ``sampled`` on every input row. Sampling is without replacement.

        The random draw is a hash of the seed and ``doc_id``, so it is deterministic across reruns and task retries.
        Rows with the same id, including null, get the same draw.
        """
        packed_df = pack_columns(docs).withColumn("log_weight", lit(0.0))
        for column, factors_df in self.log_factors.items():
            packed_df = look_up(
                packed_df.withColumn("class", _class_join_key(f"row.{column}")),
                factors_df,
                "class",
                "left",
            )
            log_factor = coalesce("log_factor", lit(self.other_log_factors[column]))
            packed_df = packed_df.select(
                "row", (col("log_weight") + log_factor).alias("log_weight")
            )
        probability = _sampling_probability(col("log_weight"))
        uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "row.doc_id"), 11) / 2**53
        return unpack_columns(
            packed_df, probability=probability, sampled=uniform_draw < probability
        )


def tempered_targets(
    docs: DataFrame, exponents: Mapping[str, float], named: int | None = None
) -> Targets:
    """Compute target shares proportional to ``tokens ** exponent``: 1 keeps the observed distribution, 0 is uniform.

    By default, each column gets a DataFrame with a target for every value that has tokens. If ``named`` is set, it gets
    a mapping for the top ``named`` values by token count instead, and the remaining values are pooled into one class.
    """
    targets = {}
    for column, exponent in exponents.items():
        counts_df = docs.groupBy(col(column).cast("string").alias("value")).agg(
            F.sum(_non_negative_tokens()).alias("tokens")
        )
        counts_df = materialize(counts_df.filter("tokens > 0"), "sizes")
        weight = F.pow("tokens", float(exponent))
        total_tokens, total_weight = counts_df.agg(
            _sum_or_zero(col("tokens")), _sum_or_zero(weight)
        ).first()
        if named is None:
            targets[column] = counts_df.select(
                "value", (weight / total_weight).alias("share")
            )
        else:
            top_counts = dict(counts_df.orderBy(desc("tokens"), "value").take(named))
            normalizer = sum(
                tokens**exponent
                for tokens in [
                    *top_counts.values(),
                    total_tokens - sum(top_counts.values()),
                ]
                if tokens
            )
            targets[column] = {
                value: tokens**exponent / normalizer
                for value, tokens in top_counts.items()
            }
    return targets


def rake(
    docs: DataFrame, targets: Targets, share: float, local_cells: int = LOCAL_CELLS
) -> Mixture:
    """Fit factors for a sample expected to contain ``share`` of the ``n_tokens`` in ``docs``, split by ``targets``.

    A class too small for its target is sampled in full, and the shortfall is redistributed proportionally within its
    column. If column targets conflict, the last column takes precedence. ``Mixture.miss`` reflects both cases, as well
    as failure to converge in 500 iterations; large deviations are logged. Duplicate rows are all counted, and null or
    negative token counts are treated as 0. A class with no tokens has probability 0, and empty input produces a mixture
    that samples nothing.

    Up to ``local_cells`` cells are fitted on the driver, which gives the same factors without Spark jobs at each step.
    """
    if not targets or not 0 < share <= 1:
        raise ValueError(
            "give targets for at least one column, and a share above 0 and at most 1"
        )
    columns = {f"class_{i}": column for i, column in enumerate(targets)}
    margins = {
        key: _class_target_shares(docs.sparkSession, key, column, targets[column])
        for key, column in columns.items()
    }
    cells = materialize(_aggregate_cells(docs, columns, margins), "cells")
    n_cells, total_tokens = cells.agg(count("*"), _sum_or_zero(col("tokens"))).first()

    margins = {
        key: _allocate_budget(classes_df, key, cells, share * total_tokens)
        for key, classes_df in margins.items()
    }
    margins = (_fit_in_memory if n_cells <= local_cells else _fit_distributed)(
        cells, margins
    )

    expected_df = materialize(_expected_cell_tokens(cells, margins), "expected")
    sample_tokens = expected_df.agg(F.sum("tokens")).first()[0] or 1
    max_deviation = F.max(F.abs(col("tokens") / sample_tokens - col("share")))
    other_log_factor = F.max(when(col("class") == _OTHERS, col("log_factor")))
    log_factors = {}
    other_log_factors = {}
    deviations = {}
    for key, column in columns.items():
        log_factors[column] = margins[key].select(col(key).alias("class"), "log_factor")
        totals_df = _with_token_totals(
            margins[key], key, expected_df
        ).withColumnRenamed(key, "class")
        other_log_factors[column], deviations[column] = totals_df.agg(
            other_log_factor, max_deviation
        ).first()
        if deviations[column] > _NOTABLE_MISS:
            _log.warning(
                "a share by %s is %.4f off its target", column, deviations[column]
            )
    return Mixture(targets, log_factors, other_log_factors, max(deviations.values()))


def _class_target_shares(
    spark: SparkSession, key: str, column: str, shares: Shares
) -> DataFrame:
    """Validate the targets and return each class's ``share``, including the pooled class of unlisted values."""
    if isinstance(shares, Mapping):
        rows = [(value, float(share)) for value, share in shares.items()]
        shares = materialize(
            spark.createDataFrame(rows, "value string, share double"), "shares"
        )
    min_share, total_share = shares.agg(
        F.min("share"), _sum_or_zero(col("share"))
    ).first()
    if (min_share or 0) < 0 or round(total_share, 9) > 1:
        raise ValueError(
            f"the targets of {column} must not be negative or add up to more than 1"
        )
    others_df = spark.range(1, numPartitions=1).select(
        lit(_OTHERS), lit(float(round(1 - total_share, 9)))
    )
    return shares.select(_class_join_key("value").alias(key), "share").union(others_df)


def _aggregate_cells(
    docs: DataFrame, columns: Mapping[str, str], margins: _Margins
) -> DataFrame:
    """Return the total ``tokens`` for each observed combination of classes."""
    join_keys = (_class_join_key(column).alias(key) for key, column in columns.items())
    cells = docs.groupBy(*join_keys).agg(F.sum(_non_negative_tokens()).alias("tokens"))
    for key, classes_df in margins.items():
        pooled_key = when(isnull("share"), _OTHERS).otherwise(col(key))
        cells = (
            look_up(cells, classes_df, key, "left")
            .withColumn(key, pooled_key)
            .drop("share")
        )
    return cells.groupBy(*columns).agg(F.sum("tokens").alias("tokens"))


def _allocate_budget(
    classes_df: DataFrame, key: str, cells: DataFrame, budget: float
) -> DataFrame:
    """Split ``budget`` by ``share`` into a per-class ``goal``, capped at its tokens, and initialize ``log_factor``."""
    classes_df = materialize(_with_token_totals(classes_df, key, cells), "supply")
    share = col("share")
    available_tokens = col("tokens")
    tokens_per_share, prev_n_uncapped = 0.0, math.inf
    while True:
        is_uncapped = (share > 0) & (share * tokens_per_share < available_tokens)
        n_uncapped, uncapped_share, capped_tokens = classes_df.agg(
            count_if(is_uncapped),
            _sum_or_zero(when(is_uncapped, share)),
            _sum_or_zero(when((share > 0) & ~is_uncapped, available_tokens)),
        ).first()
        if not 0 < n_uncapped < prev_n_uncapped:
            break
        tokens_per_share = (budget - capped_tokens) / uncapped_share
        prev_n_uncapped = n_uncapped
    target_tokens = least(share * tokens_per_share, available_tokens)
    log_factor = when(target_tokens > 0, 0.0).otherwise(-math.inf)
    return classes_df.select(
        key, "share", target_tokens.alias("goal"), log_factor.alias("log_factor")
    )


def _fit_distributed(cells: DataFrame, margins: _Margins) -> _Margins:
    """Fit the factors in Spark, one column at a time. Each step writes a checkpoint that replaces the previous one."""
    margins, checkpoint_dirs = dict(margins), {}
    target = col("goal")
    current = col("tokens")
    unsaturated = col("free")
    adjustable = when((target > current) & (unsaturated > 0), unsaturated).otherwise(
        current
    )
    step = when(current > 0, log1p((target - current) / adjustable)).otherwise(0.0)
    for _ in range(_MAX_SWEEPS):
        max_step = 0.0
        for key in margins:
            scaled_df = _with_token_totals(
                margins[key], key, _expected_cell_tokens(cells, margins), "free"
            )
            scaled_df = scaled_df.withColumns(
                {"log_factor": col("log_factor") + step, "step": step}
            ).drop("tokens", "free")
            checkpoint_dir = working_folder(cells.sparkSession, "factors")
            scaled_df.write.parquet((checkpoint_dir / "rows").path)
            scaled_df = (checkpoint_dir / "rows").read(scaled_df.schema)
            if key in checkpoint_dirs:
                checkpoint_dirs[key].remove()
            margins[key], checkpoint_dirs[key] = scaled_df.drop("step"), checkpoint_dir
            max_step = max(max_step, scaled_df.agg(F.max(F.abs("step"))).first()[0])
        if max_step < _TOLERANCE:
            break
    return margins


def _fit_in_memory(cells: DataFrame, margins: _Margins) -> _Margins:
    """Run the same fit with NumPy on the driver, collecting only the cells and their class targets."""
    for key, classes_df in margins.items():
        cells = look_up(
            cells, classes_df.select(key, col("goal").alias(f"{key}_goal")), key
        )
    table = cells.toArrow().sort_by([(key, "ascending") for key in margins])
    tokens = table["tokens"].to_numpy()
    class_names = {}
    class_indices = {}
    target_tokens = {}
    for key in margins:
        class_names[key] = table[key].unique()
        class_indices[key] = pc.index_in(table[key], class_names[key]).to_numpy()
        target_tokens[key] = np.zeros(len(class_names[key]))
        target_tokens[key][class_indices[key]] = table[f"{key}_goal"].to_numpy()
    log_factors = {
        key: np.where(target > 0, 0.0, -np.inf) for key, target in target_tokens.items()
    }

    for _ in range(_MAX_SWEEPS):
        max_step = 0.0
        for key, target in target_tokens.items():
            log_weight = sum(
                log_factors[margin_key][class_indices[margin_key]]
                for margin_key in margins
            )
            expected = tokens * np.exp(np.minimum(log_weight, 0))
            current, unsaturated = (
                np.bincount(class_indices[key], weights, len(target))
                for weights in (expected, expected * (log_weight < 0))
            )
            adjustable = np.where(
                (target > current) & (unsaturated > 0), unsaturated, current
            )
            step = np.log1p(
                np.divide(
                    target - current,
                    adjustable,
                    out=np.zeros(len(target)),
                    where=current > 0,
                )
            )
            log_factors[key] += step
            max_step = max(max_step, np.abs(step).max(initial=0))
        if max_step < _TOLERANCE:
            break

    fitted_margins = {}
    for key, classes_df in margins.items():
        factors_df = cells.sparkSession.createDataFrame(
            pa.table({key: class_names[key], "found": log_factors[key]})
        )
        classes_df = look_up(classes_df, factors_df, key, "left").withColumn(
            "log_factor", coalesce("found", "log_factor")
        )
        fitted_margins[key] = materialize(classes_df.drop("found"), "factors")
    return fitted_margins


def _expected_cell_tokens(cells: DataFrame, margins: _Margins) -> DataFrame:
    """Return each cell's expected sampled ``tokens`` under the current factors, and the unsaturated (``free``) ones."""
    for key, classes_df in margins.items():
        cells = look_up(
            cells,
            classes_df.select(key, col("log_factor").alias(f"{key}_log_factor")),
            key,
        )
    probability = _sampling_probability(
        sum(col(f"{key}_log_factor") for key in margins)
    )
    expected_tokens = col("tokens") * probability
    return cells.select(
        *margins,
        expected_tokens.alias("tokens"),
        when(probability < 1, expected_tokens).alias("free"),
    )


def _with_token_totals(
    classes_df: DataFrame, key: str, cells: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add per-class sums of the cells' ``tokens`` and any ``extra_columns``."""
    sum_columns = ["tokens", *extra_columns]
    totals_df = cells.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    return classes_df.join(totals_df, key, "left").fillna(0, sum_columns)


def _sampling_probability(log_weight: Column) -> Column:
    return exp(least(log_weight, lit(0.0)))


def _sum_or_zero(values: Column) -> Column:
    return coalesce(F.sum(values), lit(0))


def _non_negative_tokens() -> Column:
    return greatest("n_tokens", lit(0))


def _class_join_key(column: str) -> Column:
    """Build a null-safe join key. The prefix keeps values from colliding with the keys for null and pooled values."""
    return coalesce(concat(lit("="), col(column).cast("string")), lit("null"))
