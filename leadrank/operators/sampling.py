"""Sampling, splits and folds for rows with a unique ``id``, deterministic for a given seed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    lit,
    sequence,
    xxhash64,
)

from leadrank.functions.draws import HASH_RANGE, seeded_hash
from leadrank.operators.ordering import (
    RANGES_PER_GROUP,
    RankCutoff,
    OrderedRows,
    add_running_totals,
)
from leadrank.session import get_shuffle_partitions

HOLDOUT_PERCENT = 20
HOLDOUT_SEED = "split"
SLICES_PER_PARTITION = 8


def in_holdout(
    seed: int | str = HOLDOUT_SEED, percent: int = HOLDOUT_PERCENT
) -> Column:
    """Flag about ``percent`` of the ids as holdout, stable as other rows are added or removed."""
    return seeded_hash(seed, col("id")) % 100 < percent


def select_ids(df: DataFrame, count: int, seed: int | None = None) -> list[int]:
    """Return the ``count`` lowest ids or, with a seed, sample that many without replacement."""
    sort_keys = [] if seed is None else [_seeded_id_hash(seed)]
    return [row.id for row in df.select("id").orderBy(*sort_keys, "id").take(count)]


def exact_split(
    df: DataFrame, percent: int = HOLDOUT_PERCENT, seed: int = 0
) -> DataFrame:
    """Add ``holdout``, which is true for exactly ``percent`` of the rows, rounded up.

    Rows with the highest hashes are held out. Only the cutoff row is needed, so no row is shuffled.
    """
    hashed_df = df.withColumn("_draw", _seeded_id_hash(seed))
    cutoff = RankCutoff("last", "rows", f"(rows_total * {percent} + 99) div 100")
    holdout_expr = "false"
    for row in (
        OrderedRows(hashed_df, [], ["_draw", "id"], {"rows": "1"})
        .at([cutoff])
        .collect()
    ):
        if row.position:
            holdout_expr = (
                f"_draw > {row['_draw']} OR _draw = {row['_draw']} AND id <= {row.id}"
            )
    return hashed_df.withColumn("holdout", expr(holdout_expr)).drop("_draw")


def assign_folds(df: DataFrame, num_folds: int = 5, seed: int = 7) -> DataFrame:
    """Randomly assign labelled rows a 1-based ``fold``, stratified by response."""
    return _assign_stratified_folds(df, ["response"], num_folds, lit(seed))


def assign_repeated_folds(
    df: DataFrame, num_folds: int, repeats: int, seed: int
) -> DataFrame:
    """Return each row once per ``repeat_no``, with a ``fold`` assigned independently per repeat."""
    repeated = df.withColumn("repeat_no", explode(sequence(lit(1), lit(repeats))))
    seed_col = concat(lit(f"{seed}/"), col("repeat_no").cast("string"))
    return _assign_stratified_folds(
        repeated, ["repeat_no", "response"], num_folds, seed_col, repeats
    )


def _seeded_id_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "id")


def _assign_stratified_folds(
    df: DataFrame, strata: Sequence[str], num_folds: int, seed: Column, repeats: int = 1
) -> DataFrame:
    """Order each stratum by seeded hash, then id, and assign its rows to folds round-robin.

    Hashes are uniform, so equal-width slices of their range are balanced and can be ranked
    separately. With multiple ``repeats``, slice ids and thus partitions are interleaved by repeat.
    Each partition then holds a single repeat, which compresses better in the shuffle than a mix.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_slices = min(SLICES_PER_PARTITION * num_partitions, RANGES_PER_GROUP)
    join_keys = ["_slice", "response"]
    id_hash = seeded_hash(seed, col("id"))

    def to_slice_id(hash_value: Column) -> Column:
        base_slice = coalesce(floor(hash_value * num_slices / HASH_RANGE), lit(0))
        return (
            base_slice
            if repeats == 1
            else base_slice.cast("int") * repeats + col("repeat_no")
        )

    def repartition_by_slice(table: DataFrame, slice_id: Column | str) -> DataFrame:
        if repeats == 1:
            return table.repartition(num_partitions, slice_id, "response")
        return table.repartitionById(
            max(num_partitions // repeats, 1) * repeats, slice_id
        )

    sizes = df.groupBy(to_slice_id(id_hash).alias("_slice"), *strata).agg(
        F.count("*").alias("rows")
    )
    offsets = repartition_by_slice(
        add_running_totals(sizes, strata, ["_slice"], ["rows"]), "_slice"
    )
    # The window and the join share this shuffle. Hashes do not compress, so recompute them
    # afterwards instead of shuffling them.
    shuffled = repartition_by_slice(df, to_slice_id(id_hash)).withColumn(
        "_draw", id_hash
    )
    # Drop repeat_no to avoid a second shuffle for the join. Joining the offsets restores it.
    sliced = shuffled.withColumn("_slice", to_slice_id(col("_draw"))).drop(
        *set(strata) - set(join_keys)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy("_draw", "id")
    )
    ranked = sliced.withColumn("_turn", row_number)
    fold = expr(f"int((rows_before + _turn - 1) % {num_folds} + 1) AS fold")
    return ranked.join(offsets.hint("shuffle_hash"), join_keys).select(
        *df.columns, fold
    )
