"""Spearman rank correlation of all numeric features and the label.

A value's *rank score* is the number of smaller values minus the number of larger ones. This is twice its
centered mean rank, so the Pearson correlation of the scores is Spearman's rho. Each task computes
the Gram matrix of its own scores, and only these small matrices are aggregated.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.numbers import collection_literal
from flowsieve.operators.joins import build_hot_key_predicate, skew_join
from flowsieve.operators.ordering import with_running_totals
from flowsieve.schema import NUMERIC_FEATURES
from flowsieve.session import get_max_broadcast_bytes
from flowsieve.workspace import materialize, create_small_dataframe

VARIABLES = tuple(sorted((*NUMERIC_FEATURES, "label")))
TOP_PAIRS = 10
TOP_LABEL_FEATURES = 8
TIE_DECIMALS = 9
BYTES_PER_DISTINCT_VALUE = 16

# Number of quantile steps used to approximate ranks. Each quantile is off by at most one step.
QUANTILE_STEPS = 500


@dataclass(frozen=True)
class RankCorrelation:
    """Correlation matrix of the non-constant variables, sorted by name. At most 40 by 40."""

    spark: SparkSession
    names: tuple[str, ...]
    rho: np.ndarray
    n: int

    def _pairs(self) -> list[tuple[str, str, float]]:
        return [
            (a, b, float(self.rho[i, j]))
            for (i, a), (j, b) in combinations(enumerate(self.names), 2)
        ]

    def pairs(self) -> DataFrame:
        """Return one row per pair of distinct variables."""
        rows = [(*pair, self.n) for pair in self._pairs()]
        return create_small_dataframe(
            self.spark, rows, "feature_a string, feature_b string, rho double, n bigint"
        )

    def strongest(self) -> DataFrame:
        """Return the most collinear pairs and the features most strongly correlated with the label."""
        pairs = self._pairs()
        label_pairs = [
            (b if a == "label" else a, "label", rho)
            for a, b, rho in pairs
            if "label" in (a, b)
        ]
        rows = []
        for kind, candidates, limit in (
            ("pair", pairs, TOP_PAIRS),
            ("label", label_pairs, TOP_LABEL_FEATURES),
        ):
            ranked = sorted(
                candidates,
                key=lambda pair: (-round(abs(pair[2]), TIE_DECIMALS), pair[0], pair[1]),
            )
            rows += [(kind, rank, *pair) for rank, pair in enumerate(ranked[:limit], 1)]
        return create_small_dataframe(
            self.spark,
            rows,
            "kind string, place int, feature_a string, feature_b string, rho double",
        )

    def clusters(self) -> DataFrame:
        """Return the merge steps of average-linkage clustering on the rows of the correlation matrix."""
        distance_matrix = np.linalg.norm(
            self.rho[:, None, :] - self.rho[None, :, :], axis=2
        )
        clusters, merges = [(i,) for i in range(len(self.names))], []

        def format_members(pair: tuple[tuple[int, ...], tuple[int, ...]]) -> str:
            return ",".join(self.names[i] for i in sorted(pair[0] + pair[1]))

        while len(clusters) > 1:
            distances = {
                pair: float(distance_matrix[np.ix_(*pair)].mean())
                for pair in combinations(clusters, 2)
            }
            cutoff = min(distances.values()) + 10**-TIE_DECIMALS
            pair = min(
                (pair for pair, distance in distances.items() if distance < cutoff),
                key=format_members,
            )
            clusters = [cluster for cluster in clusters if cluster not in pair] + [
                pair[0] + pair[1]
            ]
            merges.append((format_members(pair), len(clusters[-1]), distances[pair]))
        return create_small_dataframe(
            self.spark, merges, "members string, size int, distance double"
        )


def _filter_complete_rows(flows: DataFrame) -> DataFrame:
    """Keep flows whose numeric features are all finite, and pack the variables into a ``values`` array."""
    all_finite = " AND ".join(
        f"abs({name}) < double('inf')" for name in NUMERIC_FEATURES
    )
    return flows.where(all_finite).selectExpr(
        "id", f"array({', '.join(VARIABLES)}) AS values"
    )


def _correlate(
    df: DataFrame, to_scores: Callable[[np.ndarray], np.ndarray]
) -> RankCorrelation:
    """Compute the Pearson correlation after applying ``to_scores`` to each batch of ``values``."""
    num_variables = len(VARIABLES)

    def compute_gram_matrix(batches):
        gram = np.zeros((num_variables + 1, num_variables + 1))
        for batch in batches:
            scores = to_scores(
                batch.column(0).flatten().to_numpy().reshape(-1, num_variables)
            )
            # Prepend a column of ones so the product also contains the row count and column sums.
            block = np.column_stack([np.ones(len(scores)), scores])
            gram += block.T @ block
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})

    partial_sums = df.select("values").mapInArrow(
        compute_gram_matrix, "cell bigint, product double"
    )
    moments = np.zeros((num_variables + 1, num_variables + 1))
    for flat_index, product in (
        partial_sums.groupBy("cell").agg(F.sum("product")).collect()
    ):
        moments.flat[flat_index] = product

    n, sums = moments[0, 0], moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(sums, sums) / max(n, 1)
    non_constant = np.flatnonzero(covariance.diagonal() > 0)
    norms = np.sqrt(covariance.diagonal()[non_constant])
    rho = np.clip(
        covariance[np.ix_(non_constant, non_constant)] / np.outer(norms, norms), -1, 1
    )
    np.fill_diagonal(rho, 1)
    return RankCorrelation(
        df.sparkSession, tuple(VARIABLES[i] for i in non_constant), rho, int(n)
    )


def _correlate_with_lookup(
    df: DataFrame, value_counts: Mapping[int, tuple[np.ndarray, np.ndarray]]
) -> RankCorrelation:
    """Correlate rank scores looked up from broadcast, sorted value counts. Other variables must already be scored."""
    broadcast_lookup = df.sparkSession.sparkContext.broadcast(
        {
            i: (values, np.concatenate([[0], np.cumsum(counts)]))
            for i, (values, counts) in value_counts.items()
        }
    )

    def score_column(
        column: np.ndarray, values: np.ndarray, cumulative_counts: np.ndarray
    ) -> np.ndarray:
        left = values.searchsorted(column)
        right = left + (values.take(left, mode="clip") == column)
        return (
            cumulative_counts[left] + cumulative_counts[right] - cumulative_counts[-1]
        )

    def to_scores(block: np.ndarray) -> np.ndarray:
        lookup = broadcast_lookup.value
        return np.column_stack(
            [
                score_column(column, *lookup[i]) if i in lookup else column
                for i, column in enumerate(block.T)
            ]
        )

    try:
        return _correlate(df, to_scores)
    finally:
        broadcast_lookup.unpersist()


def _with_joined_scores(
    df: DataFrame, counts: DataFrame, join_variables: Sequence[int]
) -> DataFrame:
    """Replace the values of ``join_variables`` with rank scores, using a distributed running count and a join."""
    counts = counts.where(F.col("variable").isin(join_variables))
    ranked = with_running_totals(counts, ["variable"], ["value"], {"n": F.col("count")})
    score = 2 * F.col("n") - F.col("count") - F.col("n_overall")
    scores = materialize(
        ranked.select("variable", "value", "count", score.cast("double").alias("score"))
    )

    join_keys = ["variable", "value"]
    stack_args = ", ".join(f"{i}, values[{i}]" for i in join_variables)
    long_df = df.selectExpr(
        "id", f"stack({len(join_variables)}, {stack_args}) AS (variable, value)"
    )
    scored = skew_join(
        build_hot_key_predicate(scores, join_keys, weight=F.col("count")),
        long_df,
        scores.drop("count"),
        join_keys,
    )
    wide_df = scored.groupBy("id").agg(
        *[
            F.expr(f"max(if(variable = {i}, score, NULL)) AS v{i}")
            for i in join_variables
        ]
    )
    if passthrough_exprs := [
        f"values[{i}] AS v{i}" for i in range(len(VARIABLES)) if i not in join_variables
    ]:
        wide_df = wide_df.join(df.selectExpr("id", *passthrough_exprs), "id")
    return wide_df.select(
        F.array(*[f"v{i}" for i in range(len(VARIABLES))]).alias("values")
    )


def select_broadcast_variables(
    distinct_counts: Mapping[int, int], max_bytes: int
) -> list[int]:
    """Select the lowest-cardinality variables whose lookup tables together fit in ``max_bytes``."""
    by_cardinality = sorted(distinct_counts, key=lambda i: (distinct_counts[i], i))
    cumulative_bytes = accumulate(
        distinct_counts[i] * BYTES_PER_DISTINCT_VALUE for i in by_cardinality
    )
    return [
        i for i, total in zip(by_cardinality, cumulative_bytes) if total <= max_bytes
    ]


def spearman(flows: DataFrame) -> RankCorrelation:
    """Compute the exact Spearman correlation matrix over flows whose numeric features are all finite.

    Variables whose distinct values fit in a broadcast are ranked map-side. Only the remaining
    variables are shuffled by value.
    """
    df = _filter_complete_rows(flows)
    long_df = df.select(F.posexplode("values").alias("variable", "value"))
    counts = materialize(long_df.groupBy("variable", "value").count())
    distinct_counts = dict(counts.groupBy("variable").count().collect())
    broadcast_variables = select_broadcast_variables(
        distinct_counts, get_max_broadcast_bytes(flows.sparkSession)
    )
    if join_variables := sorted(set(distinct_counts) - set(broadcast_variables)):
        df = _with_joined_scores(df, counts, join_variables)
    lookup_table = (
        counts.where(F.col("variable").isin(broadcast_variables))
        .toArrow()
        .sort_by("value")
    )
    variable, value, count = (
        lookup_table[name].to_numpy() for name in ("variable", "value", "count")
    )
    return _correlate_with_lookup(
        df,
        {i: (value[variable == i], count[variable == i]) for i in broadcast_variables},
    )


def estimate_spearman(flows: DataFrame) -> RankCorrelation:
    """Approximate the Spearman matrix by ranking against a fixed quantile grid, in two scans without shuffling flows.

    Flows are not sampled, and the grid includes each variable's minimum and maximum, so sparse
    variables keep their few nonzero values.
    """
    df = _filter_complete_rows(flows)
    probabilities = collection_literal(
        [step / QUANTILE_STEPS for step in range(1, QUANTILE_STEPS)], "array<double>"
    )
    quantiles = F.percentile_approx("value", probabilities, QUANTILE_STEPS)
    long_df = df.select(F.posexplode("values").alias("variable", "value"))
    grids = long_df.groupBy("variable").agg(
        F.concat(F.array(F.min("value")), quantiles, F.array(F.max("value")))
    )
    return _correlate_with_lookup(
        df, {i: np.unique(grid, return_counts=True) for i, grid in grids.collect()}
    )
