"""Range boundaries that split the ordered rows of heavy keys into slices of roughly equal size."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from riskloom.functions.columns import evaluate_once
from riskloom.operators.skew import HeavyKeys, KeySample, key_hash


@dataclass(frozen=True)
class SliceBoundaries:
    """A sorted array literal of (key hash, order values). A row's slice ID is the number of boundaries before it.

    `splits_ties` is true if rows tied on their first order value span more than one slice.
    """

    heavy: HeavyKeys
    points: Column
    point_type: StructType
    size: int
    splits_ties: bool

    @classmethod
    def choose(
        cls,
        sample: KeySample,
        heavy_keys: HeavyKeys,
        order: Sequence[Column],
        delays: Collection[int],
    ) -> SliceBoundaries:
        """Place a boundary after every `sample.rows_per_slice` sampled rows.

        Each row is also counted at every offset in `delays`, where its delayed inputs will be routed.
        This distributes a burst's delayed inputs over as many slices as the burst itself.
        """
        names = ["key", *[f"order_{index}" for index in range(len(order))]]
        candidates = (
            sample.rows.filter(heavy_keys.match)
            .select(key_hash(heavy_keys.keys), *order)
            .toDF(*names)
        )
        if delays:
            candidates = candidates.withColumn(
                "order_0",
                F.explode(F.array(*[F.col("order_0") + d for d in (0, *delays)])),
            )
        rank = F.row_number().over(Window.partitionBy("key").orderBy(*names[1:]))
        boundaries = candidates.withColumn("rank", rank).filter(
            F.col("rank") % sample.rows_per_slice == 0
        )
        has_ties = F.size(F.collect_set(F.struct("key", "order_0"))) < F.count("*")
        points_json, size, splits_ties = boundaries.agg(
            F.to_json(F.collect_list(F.struct(*names))), F.count("*"), has_ties
        ).first()
        point_type = candidates.schema.toNullable()
        return cls(
            heavy_keys,
            F.sort_array(F.from_json(F.lit(points_json), ArrayType(point_type))),
            point_type,
            size,
            splits_ties,
        )

    def slice_of(self, order: Sequence[Column]) -> Column:
        """Return the slice ID for a row of a heavy key.

        Rows that tie across several boundaries, such as duplicates, are assigned to those slices at
        random. Checkpoint the result so that a retried task sees the same assignment.
        """
        first_slice = self.first_slice_at(order)
        if not self.splits_ties:
            return first_slice
        return first_slice + F.floor(
            F.rand(1) * (self._count_points(order, operator.le) - first_slice + 1)
        ).cast("int")

    def first_slice_at(self, order_prefix: Sequence[Column]) -> Column:
        """Return the first slice that can contain a row at or after the given leading order values."""
        return self._count_points(order_prefix, operator.lt)

    def _count_points(
        self,
        order_prefix: Sequence[Column],
        precedes: Callable[[Column, Column], Column],
    ) -> Column:
        """Count the preceding boundaries by binary search. Omitted order values are null, which sorts first."""
        values = [key_hash(self.heavy.keys), *order_prefix]
        values += [F.lit(None)] * (len(self.point_type) - len(values))
        search_key = F.struct(
            *[
                value.cast(f.dataType).alias(f.name)
                for value, f in zip(values, self.point_type)
            ]
        )
        steps = [2**power for power in range(self.size.bit_length(), -1, -1)]

        def binary_search(target: Column) -> Column:
            def advance(offset: Column, step: Column) -> Column:
                return F.when(
                    precedes(F.get(self.points, offset + step - 1), target),
                    offset + step,
                ).otherwise(offset)

            return F.aggregate(F.lit(steps), F.lit(0), advance)

        return evaluate_once(search_key, binary_search)
