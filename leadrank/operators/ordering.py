"""Exact ranks and running totals within groups of any size.

A window over a whole group runs in a single task, so this module range-partitions each group by
sort key instead. A histogram provides each range's totals and hence its offset. Oversized ranges
are subdivided with further histograms, and the window then runs per range. Histograms shuffle only
aggregates, and rows with equal sort keys are pre-aggregated, so ties and duplicates add no shuffle
cost.

For every count ``c``, a range or row has the columns ``c`` (its own count), ``c_before`` (the sum
of all preceding rows in its group) and ``c_total`` (the group total). Conditions are SQL
expressions over these columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from leadrank.functions.values import log_bin
from leadrank.operators.joins import Lookup
from leadrank.session import get_shuffle_partitions
from leadrank.sources.folders import stage

ROWS_PER_RANGE = 100_000
# Soft cap on ranges per group; ranges grow beyond ROWS_PER_RANGE to stay near it.
RANGES_PER_GROUP = 32_768
MIN_PARTITIONS = 16
SMALL_PARTITION_COUNT = 64
MAX_PARTITIONS = 4_096


@dataclass(frozen=True)
class RankCutoff:
    """The point at which the running total of ``count`` reaches ``position``.

    ``position`` is a SQL expression over the group totals; 0 selects the group's first row.
    """

    label: int | str
    count: str
    position: str


@dataclass(frozen=True)
class CumulativeScan:
    """A cumulative sum of one ``count`` within each group.

    If ``rising`` is set, the first sort column is ascending; the tie-break order is unchanged.
    """

    label: int
    count: str
    rising: bool = False


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped on the ``by`` columns and sorted on the non-null, numeric ``order`` columns.

    The first sort column is descending, and the others break ties in ascending order.
    ``counts`` maps names to the integer SQL expressions to sum; the first must be positive.
    ``distinct`` declares that sort keys are unique within each group, which saves a shuffle.
    ``rows`` is read at least twice, so it must be deterministic and should be materialized.
    """

    rows: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    counts: Mapping[str, str]
    distinct: bool = False

    def running_totals(self) -> DataFrame:
        """Return running totals with one row per group and distinct sort key."""
        _, rows = self._cut_evenly()
        return self._sort_ranges(rows)

    def numbered(
        self,
        start: int = 1,
        in_order: bool = False,
        sides: Sequence[CumulativeScan] = (),
    ) -> DataFrame:
        """Return running totals for each occurrence of a key, with its ``position`` in the group.

        ``start=0`` prepends a row to each group. With ``in_order``, the output is globally sorted
        and ready to write. With ``sides``, the output is unordered and repeated per ``side``, with
        running totals for the first count and for that scan's count, named ``counted``.
        """
        ranges, rows = self._cut_evenly()
        offset = f"{self._size}_before"
        is_oversized = f"{self._size} > {self._limit}"
        is_skewed = not ranges.where(is_oversized).isEmpty()
        first = f"if({offset} = 0, {start}, {offset} + 1)"
        last = f"{offset} + {self._size}"
        if sides:
            totals = self._sort_sides(ranges, rows, sides, is_skewed)
        else:
            totals = self._sort_ranges(rows, in_order and not is_skewed)
        chunks = totals.selectExpr(
            "*", f"explode(sequence({first}, {last}, {ROWS_PER_RANGE})) AS _chunk"
        )
        if is_skewed:
            # A hot key has too many duplicates for one task to explode, so repartition its chunks.
            chunks = stage(chunks)
            num_partitions = get_shuffle_partitions(rows.sparkSession)
            skewed_chunks = chunks.where(is_oversized).repartition(
                num_partitions, "_chunk"
            )
            chunks = chunks.where(f"NOT {is_oversized}").unionByName(skewed_chunks)
        positions = (
            f"explode(sequence(_chunk, least(_chunk + {ROWS_PER_RANGE - 1}, {last})))"
        )
        numbered_df = chunks.withColumn("position", expr(positions)).drop("_chunk")
        return (
            numbered_df.orderBy(*self.by, "position")
            if in_order and is_skewed
            else numbered_df
        )

    def where(self, condition: str) -> DataFrame:
        """Return the running totals that match ``condition``, sorting only the matching ranges.

        The condition must hold for a range if it holds for any row in it.
        """
        _, rows = self._cut(
            f"if({self._size} > {ROWS_PER_RANGE}, {MAX_PARTITIONS}, 0)", condition
        )
        return self._sort_ranges(rows).where(condition)

    def at(self, cutoffs: Sequence[RankCutoff]) -> DataFrame:
        """Return each group's row at each cutoff, with ``label``, ``count`` and ``position``."""
        conditions = [
            f"""if(({cutoff.position}) = 0, {self._size}_before = 0,
                   ({cutoff.position}) - {cutoff.count}_before BETWEEN 1 AND {cutoff.count})"""
            for cutoff in cutoffs
        ]
        structs = [
            f"""struct({cutoff.label!r} AS label, {cutoff.count!r} AS count,
                       bigint({cutoff.position}) AS position, {condition} AS _here)"""
            for cutoff, condition in zip(cutoffs, conditions)
        ]
        cutoff_df = self.where(" OR ".join(conditions))
        return cutoff_df.selectExpr("*", f"inline(array({', '.join(structs)}))").where(
            "_here"
        )

    def ranges(self, num_parts_expr: str) -> DataFrame:
        """Return only range totals, subdividing each range until ``num_parts_expr`` is 0."""
        ranges, _ = self._cut(num_parts_expr)
        return ranges.select(*self.by, *self.counts, *self._offsets)

    @property
    def _size(self) -> str:
        return next(iter(self.counts))

    @property
    def _limit(self) -> str:
        return f"greatest({ROWS_PER_RANGE}, {self._size}_total / {RANGES_PER_GROUP})"

    @property
    def _offsets(self) -> list[str]:
        return [
            f"{name}_{suffix}" for name in self.counts for suffix in ("before", "total")
        ]

    def _cut_evenly(self) -> tuple[DataFrame, DataFrame]:
        return self._cut(
            f"if({self._size} > {self._limit}, 4 * {self._size} / {self._limit}, 0)"
        )

    def _cut(
        self, num_parts_expr: str, keep: str = "true"
    ) -> tuple[DataFrame, DataFrame]:
        """Return the final ranges that match ``keep``, and their rows with the range offsets.

        ``num_parts_expr`` is SQL for the number of subranges, or 0 to leave a range undivided.
        """
        sort_keys = [
            f"-double({self.order[0]})",
            *[f"double({name})" for name in self.order[1:]],
        ]
        base_cols = [*self.by, *self.order, *self.counts]
        rows = self.rows.selectExpr(
            *self.by,
            *self.order,
            *[f"{count} AS {name}" for name, count in self.counts.items()],
            "0L AS _parent",
        ).withColumn("_part", coalesce(log_bin(expr(sort_keys[0])), lit(0)))
        parent_offsets = []
        while True:
            ranges = Lookup.of(
                self._histogram(rows, sort_keys, parent_offsets, num_parts_expr).where(
                    keep
                )
            )
            summary = ranges.table.selectExpr("collect_set(_part)", "count(_division)")
            [(matching_parts, num_to_subdivide)] = summary.collect()
            if len(matching_parts) <= SMALL_PARTITION_COUNT:
                # Most rows match no range here, and a filter prunes them faster than the join.
                rows = rows.where(col("_part").isin(matching_parts))
            joined_df = ranges.narrow(lambda table: table.drop(*self.counts)).attach(
                rows.select(*base_cols, "_parent", "_part"),
                ["_parent", "_part", *self.by],
                "inner",
            )
            if not num_to_subdivide:
                return ranges.table, joined_df.select(*base_cols, *self._offsets)
            key_cases = " ".join(
                f"WHEN {axis} THEN {key}" for axis, key in enumerate(sort_keys)
            )
            fraction = f"(CASE _division.axis {key_cases} END - _division.low) / _division.width"
            parent_offsets = self._offsets
            rows = joined_df.selectExpr(
                *base_cols,
                *parent_offsets,
                f"{self._size}_before AS _parent",
                f"coalesce(floor({fraction} * _division.parts), 0) AS _part",
            )

    def _histogram(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        parent_offsets: Sequence[str],
        num_parts_expr: str,
    ) -> DataFrame:
        """Aggregate each parent's subranges and choose the key, if any, to subdivide each on."""
        aggregates = [
            *[f"sum({name}) AS {name}" for name in self.counts],
            *[f"max({name}) AS {name}" for name in parent_offsets],
            *[f"min({key}) AS _low{axis}" for axis, key in enumerate(keys)],
            *[f"max({key}) AS _high{axis}" for axis, key in enumerate(keys)],
        ]
        division_cases = [
            f"""WHEN _low{axis} < _high{axis} THEN struct(
                    {axis} AS axis, _low{axis} AS low, _high{axis} - _low{axis} AS width,
                    int(least(greatest({num_parts_expr}, {MIN_PARTITIONS}), {MAX_PARTITIONS})) AS parts)"""
            for axis in range(len(keys))
        ]
        totals = rows.groupBy("_parent", "_part", *self.by).agg(*map(expr, aggregates))
        return add_running_totals(
            totals, ["_parent", *self.by], ["_part"], list(self.counts)
        ).selectExpr(
            "*",
            f"CASE WHEN {num_parts_expr} = 0 THEN NULL {' '.join(division_cases)} END AS _division",
        )

    def _sort_ranges(self, rows: DataFrame, in_order: bool = False) -> DataFrame:
        if not self.distinct:
            sums = [expr(f"sum({name}) AS {name}") for name in self.counts]
            rows = rows.groupBy(*self.by, *self.order, *self._offsets).agg(*sums)
        order_by = [f"{self.order[0]} DESC", *self.order[1:]]
        range_keys = [*self.by, f"{self._size}_before"]
        partitioned_df = rows.repartitionByRange(*range_keys) if in_order else rows
        return add_running_totals(
            partitioned_df, range_keys, order_by, list(self.counts)
        )

    def _sort_sides(
        self,
        ranges: DataFrame,
        rows: DataFrame,
        sides: Sequence[CumulativeScan],
        is_skewed: bool,
    ) -> DataFrame:
        """Compute totals per scan, shuffling by range once before adding offsets and scan rows."""
        size_col, (sort_col, *tiebreakers) = self._size, self.order
        range_keys = [f"{size_col}_before", *self.by]
        rows = rows.select(*range_keys, *self.order, *self.counts)
        if is_skewed:
            sums = [F.sum(name).alias(name) for name in self.counts]
            rows = rows.groupBy(*range_keys, *self.order).agg(*sums)
        # AQE coalesces partitions by shuffle size and would not account for the rows each scan adds.
        partitioned_df = rows.repartition(
            len(sides) * get_shuffle_partitions(rows.sparkSession), *range_keys
        )
        joined_df = Lookup.of(self._offsets_from_both_ends(ranges)).attach(
            partitioned_df, range_keys, "inner"
        )

        def build_scan_struct(scan: CumulativeScan) -> str:
            sign, suffix = ("-", "below") if scan.rising else ("", "before")
            return f"""struct({scan.label} AS side, {sign}{sort_col} AS {sort_col},
                              {size_col}_{suffix} AS {size_col}_before, {scan.count} AS counted,
                              {scan.count}_{suffix} AS counted_before,
                              {scan.count}_total AS counted_total)"""

        exploded_df = joined_df.selectExpr(
            f"{size_col}_before AS _range_before",
            *self.by,
            *tiebreakers,
            size_col,
            f"{size_col}_total",
            f"inline(array({', '.join(map(build_scan_struct, sides))}))",
        )
        partition_by = ["_range_before", *self.by, "side"]
        order_by = [f"{sort_col} DESC", *tiebreakers]
        totals = add_running_totals(
            exploded_df,
            partition_by,
            [*order_by, "counted DESC"],
            [size_col, "counted"],
        )
        return totals.drop("_range_before")

    def _offsets_from_both_ends(self, ranges: DataFrame) -> DataFrame:
        """Return each range's offsets, plus ``c_below``, its offset in an ascending scan.

        An ascending scan reverses the ranges, except among those tied on the first sort column.
        """
        tie_window = f"OVER (PARTITION BY {', '.join([*self.by, '_low0'])})"
        ascending_offsets = [
            f"""{name}_total - max({name}_before + {name}) {tie_window}
                + {name}_before - min({name}_before) {tie_window} AS {name}_below"""
            for name in self.counts
        ]
        return ranges.selectExpr(*self.by, *self._offsets, *ascending_offsets)


def add_running_totals(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    counts: Sequence[str],
) -> DataFrame:
    """Add running totals within each window partition, which must be bounded in size.

    If ``rows`` already has offsets for a count, they are used as the partition's starting offsets.
    """
    window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"
    running_window = f"{window} ROWS UNBOUNDED PRECEDING"
    full_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    totals = {}
    for name in counts:
        totals[f"{name}_before"] = f"sum({name}) OVER ({running_window}) - {name}"
        if f"{name}_before" in rows.columns:
            totals[f"{name}_before"] += f" + {name}_before"
        else:
            totals[f"{name}_total"] = f"sum({name}) OVER ({full_window})"
    return rows.withColumns({name: expr(total) for name, total in totals.items()})
