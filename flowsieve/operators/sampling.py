"""Deterministic random sampling with exact sample sizes.

Each flow's sampling key (``ticket``) is a seeded hash of its ``id``. Distinct ids get distinct keys, and a
sample takes the lowest ones, so results are independent of row order and partitioning and stable across retries.
"""

from collections.abc import Callable, Mapping
from fractions import Fraction
from itertools import accumulate
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.numbers import collection_literal
from flowsieve.operators.joins import fits_broadcast, lookup_join
from flowsieve.operators.ordering import with_row_number, top_n
from flowsieve.operators.quantiles import values_at_ranks
from flowsieve.schema import SEED
from flowsieve.session import get_shuffle_partitions
from flowsieve.workspace import materialize, create_small_dataframe

TEST_FRACTION = Fraction(1, 5)
TUNING_FRACTION = Fraction(3, 10)
CV_FOLDS = 3

# Number of flows per class in the analyst review set.
REVIEW_QUOTAS = {
    "Normal": 6,
    "Exploits": 3,
    "DoS": 3,
    "Fuzzers": 3,
    "Worms": 2,
    "Generic": 1,
    "Reconnaissance": 1,
    "Backdoor": 1,
}


def ticket(salt: str, seed: int = SEED) -> Column:
    """Return a flow's pseudorandom sampling key. Different salts give independent orderings."""
    return F.xxhash64(F.lit(salt), F.lit(seed), F.col("id"))


def class_sizes(flows: DataFrame, class_col: str) -> DataFrame:
    """Count the flows in each class as ``class_flows``. Class names are arbitrary, so cardinality is unbounded."""
    return materialize(flows.groupBy(class_col).agg(F.count("*").alias("class_flows")))


def lookup_by_class(
    mapping: Mapping, class_col: str, data_type: str = "bigint"
) -> Column:
    """Look up each row's class in ``mapping``."""
    return collection_literal(dict(mapping), f"map<string,{data_type}>")[
        F.col(class_col).cast("string")
    ]


def proportional_quotas(
    sizes: DataFrame, fraction: Fraction, round_fn: Callable[[Fraction], int]
) -> DataFrame:
    """Add each class's proportional ``quota`` using the largest remainder method.

    The quotas sum to ``fraction`` of all flows, rounded with ``round_fn``. Ties are broken by class size
    descending, then class name ascending.
    """
    numerator = f"class_flows * {fraction.numerator}"
    base_quota = F.expr(f"{numerator} div {fraction.denominator}")
    remainder = F.expr(f"{numerator} % {fraction.denominator}")
    total_flows, allocated = sizes.agg(F.sum("class_flows"), F.sum(base_quota)).first()
    unallocated = round_fn(total_flows * fraction) - allocated if total_flows else 0
    ranked_df = with_row_number(
        sizes, [remainder.desc(), F.desc("class_flows"), sizes.columns[0]], "place"
    )
    return ranked_df.select(
        *sizes.columns,
        (base_quota + (F.col("place") <= unallocated).cast("int")).alias("quota"),
    )


def stratified_split(flows: DataFrame, split_spec: DataFrame, salt: str) -> DataFrame:
    """Randomly divide each class into splits of exact sizes and add the zero-based split index ``part``.

    ``split_spec`` holds the class in its first column and, in ``starts``, the row offset of each split after
    the first. Its other columns are also added to the output. Only the sampling keys at split boundaries
    are searched for, so the flows are never sorted, regardless of class size.
    """
    class_col = split_spec.columns[0]
    split_spec = materialize(split_spec)
    can_broadcast = fits_broadcast(split_spec)
    keys_df = flows.select(class_col, ticket(salt).alias("value"))
    keys_df = lookup_join(
        keys_df, split_spec.select(class_col, "starts"), [class_col], can_broadcast
    )
    boundaries = values_at_ranks(
        keys_df,
        [class_col, "starts"],
        F.col("starts"),
        lambda value: F.shiftright(value, 54),
    )
    keys_by_rank = boundaries.groupBy(class_col).agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at")
    )

    # A split that starts past a class's last row has a null start key and receives no rows from that class.
    start_keys = F.transform("starts", lambda rank: F.col("at")[rank])
    lookup_df = materialize(
        split_spec.join(keys_by_rank, class_col, "left")
        .withColumn("starts", start_keys)
        .drop("at")
    )
    split_index = F.size(
        F.filter("starts", lambda start_key: ticket(salt) >= start_key)
    )
    return (
        lookup_join(flows, lookup_df, [class_col], can_broadcast)
        .withColumn("part", split_index)
        .drop("starts")
    )


def draw(flows: DataFrame, quotas: DataFrame, salt: str) -> DataFrame:
    """Add the columns of ``quotas`` and flag exactly ``quota`` random flows per class as ``chosen``."""
    split_df = stratified_split(
        flows, quotas.withColumn("starts", F.array("quota")), salt
    )
    return split_df.withColumn("chosen", F.col("part") == 0).drop("part")


def with_fold(flows: DataFrame, salt: str = "split") -> DataFrame:
    """Add ``fold``, a stratified train/test split with exactly 20% of the flows (rounded up) in 'test'.

    Also adds the class size ``class_flows`` and its test quota ``class_test_flows``.
    """
    flagged_df = draw(
        flows,
        proportional_quotas(class_sizes(flows, "attack_cat"), TEST_FRACTION, ceil),
        salt,
    )
    fold = F.when(F.col("chosen"), "test").otherwise("train").alias("fold")
    return flagged_df.select(
        *flows.columns, "class_flows", F.col("quota").alias("class_test_flows"), fold
    )


def split_train_test(flows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flows into train and test DataFrames by their ``fold`` column."""
    return flows.where(F.col("fold") == "train"), flows.where(F.col("fold") == "test")


def with_tuning_sample_flag(flows: DataFrame) -> DataFrame:
    """Flag a stratified sample of exactly 30% of the flows (rounded down) as ``chosen`` and add ``class_quota``."""
    quotas = proportional_quotas(
        class_sizes(flows, "attack_cat"), TUNING_FRACTION, floor
    ).drop("class_flows")
    return draw(flows, quotas, "tuning").withColumnRenamed("quota", "class_quota")


def with_cv_fold(flows: DataFrame, num_folds: int = CV_FOLDS) -> DataFrame:
    """Add ``cv_fold``. Fold sizes differ by at most one, both per label and in total."""
    fold_starts, assigned = [], 0
    for label, size in sorted(
        flows.groupBy("label").count().collect(), key=lambda row: (-row[1], row[0])
    ):
        # Assign remainder rows round-robin, continuing from where the previous label stopped.
        fold_sizes = [
            size // num_folds + ((fold - assigned) % num_folds < size % num_folds)
            for fold in range(num_folds - 1)
        ]
        fold_starts.append((label, list(accumulate(fold_sizes))))
        assigned += size
    split_spec = create_small_dataframe(
        flows.sparkSession, fold_starts, "label int, starts array<bigint>"
    )
    return stratified_split(flows, split_spec, "cross-validation").withColumnRenamed(
        "part", "cv_fold"
    )


def uniform_sample(flows: DataFrame, size: int) -> DataFrame:
    """Sample ``size`` flows without replacement and add ``row_no`` in ``id`` order."""
    sample_df = (
        flows.withColumn("ticket", ticket("sample"))
        .orderBy("ticket")
        .limit(size)
        .drop("ticket")
    )
    return sample_df.withColumn("row_no", F.row_number().over(Window.orderBy("id")))


def quota_sample(
    flows: DataFrame, quotas: Mapping[str, int] = REVIEW_QUOTAS
) -> DataFrame:
    """Sample each class up to its quota, adding a random overall rank (``place``) and a per-class rank (``draw_no``)."""
    class_window = Window.partitionBy("attack_cat")
    sample_df = (
        flows.where(F.col("attack_cat").isin(*quotas)).withColumn(
            "draw_no", F.row_number().over(class_window.orderBy(ticket("review")))
        )
        # The constant bound lets Spark drop all but a few rows per class before the shuffle.
        .where(
            (F.col("draw_no") <= max(quotas.values()))
            & (F.col("draw_no") <= lookup_by_class(quotas, "attack_cat"))
        )
    )
    ranked_df = top_n(sample_df, sum(quotas.values()), [ticket("review order")])
    return ranked_df.withColumn(
        "draw_no", F.row_number().over(class_window.orderBy("place"))
    )


def with_random_rank(flows: DataFrame) -> DataFrame:
    """Add ``place``, each flow's one-based position in a uniform random permutation."""
    bucket_bits = (16 * get_shuffle_partitions(flows.sparkSession)).bit_length()
    keyed_df = flows.withColumn("ticket", ticket("replay"))
    return with_row_number(
        keyed_df, ["ticket"], "place", F.shiftright("ticket", 64 - bucket_bits)
    ).drop("ticket")
