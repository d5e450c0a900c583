"""Stratified splits and folds of exact sizes, without sorting or shuffling the rows.

Every food gets a pseudo-random hash of its id (``_draw``). Within a class, the splits are consecutive
hash ranges, so only the cut point at which each split starts is needed. A few map-side histograms of
the hashes' leading bits locate these cut points, and a plain expression then assigns each row its split.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, Row

from larder.functions.sql import literal, aliased_columns
from larder.operators.sampling import SEED, random_draw
from larder.sources.schemas import LABEL_COLUMN
from larder.sources.small_tables import collect_per_class

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TEST_FRACTION = Fraction(1, 5)
VALIDATION_FRACTION = Fraction(1, 10)
FOLDS = 5

_DRAW_BITS = 64
_BITS_PER_PASS = 10

PartSizes = Callable[[dict[int, int]], dict[int, list[int]]]


@dataclass(frozen=True)
class Stratification:
    """A fitted assignment of foods to splits or folds (``parts``). Rows with the same id always get the same split.

    ``cuts`` holds, for each of the ``classes``, the hash at which each split after the first starts;
    trailing empty splits have no cut point.
    """

    parts: Sequence[str | int]
    classes: Sequence[int] = ()
    cuts: Sequence[Sequence[int]] = ()
    seed: int = SEED

    def assign(self, df: DataFrame, output_col: str) -> DataFrame:
        """Set ``output_col`` to each row's split. Classes not seen during fitting go to the first split."""
        index_exprs = (
            " + ".join(["0", *(f"int(_draw >= {cut}L)" for cut in cuts)])
            for cuts in self.cuts
        )
        when_clauses = " ".join(
            f"WHEN {label} THEN {expr}"
            for label, expr in zip(self.classes, index_exprs)
        )
        split_index = (
            f"CASE {LABEL_COLUMN} {when_clauses} ELSE 0 END" if when_clauses else "0"
        )
        hashed = _with_random_draw(df.drop(output_col), self.seed)
        return hashed.selectExpr(
            "* EXCEPT (_draw)", f"{literal(self.parts)}[{split_index}] AS {output_col}"
        )


def fit_split(
    df: DataFrame,
    test_fraction: Fraction = TEST_FRACTION,
    val_fraction: Fraction = VALIDATION_FRACTION,
    seed: int = SEED,
) -> Stratification:
    """Fit a stratified test/validation/train split; the test and validation sizes are rounded up to whole rows."""

    def get_split_sizes(counts: dict[int, int]) -> dict[int, list[int]]:
        test_sizes = _apportion(counts, test_fraction)
        val_sizes = _apportion(
            {label: counts[label] - test_sizes[label] for label in counts},
            val_fraction / (1 - test_fraction),
        )
        return {label: [test_sizes[label], val_sizes[label]] for label in counts}

    return _fit(df, [TEST, VALIDATION, TRAIN], get_split_sizes, seed)


def fit_folds(
    df: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> Stratification:
    """Fit stratified folds whose sizes differ by at most one, per class and overall."""

    def get_fold_sizes(counts: dict[int, int]) -> dict[int, list[int]]:
        # Size the folds round-robin, with each class continuing from where the previous one stopped.
        offsets = accumulate(counts.values(), initial=0)
        return {
            label: [
                len(range((fold - offset) % num_folds, count, num_folds))
                for fold in range(num_folds - 1)
            ]
            for (label, count), offset in zip(counts.items(), offsets)
        }

    return _fit(df, list(range(num_folds)), get_fold_sizes, seed)


def compute_split_sizes(df: DataFrame) -> DataFrame:
    """Return the number and percentage of foods in each ``data_split``."""
    sizes = df.groupBy("data_split").agg(*aliased_columns(foods="count(*)"))
    return sizes.selectExpr("*", "100 * foods / sum(foods) OVER () AS percentage")


def _apportion(counts: dict[int, int], fraction: Fraction) -> dict[int, int]:
    """Allocate a fraction of all rows, rounded up, proportionally across classes by the largest remainder method."""
    total = sum(counts.values())
    target_size = ceil(total * fraction)
    quotas = {
        label: Fraction(count * target_size, total or 1)
        for label, count in counts.items()
    }
    num_unallocated = target_size - sum(map(int, quotas.values()))
    rounded_up_labels = sorted(quotas, key=lambda label: -(quotas[label] % 1))[
        :num_unallocated
    ]
    return {
        label: int(quota) + (label in rounded_up_labels)
        for label, quota in quotas.items()
    }


def _with_random_draw(df: DataFrame, seed: int) -> DataFrame:
    return df.selectExpr(
        "*", f"{random_draw('bigint(fdc_id)', 'split', seed)} AS _draw"
    )


def _fit(
    df: DataFrame, parts: list, get_leading_sizes: PartSizes, seed: int
) -> Stratification:
    """Find the hash at each cut point's rank by radix selection, refining unresolved buckets by ten bits per pass."""
    hashes = _with_random_draw(df, seed).selectExpr(
        f"bigint({LABEL_COLUMN}) AS label", "_draw"
    )
    shift = _DRAW_BITS - _BITS_PER_PASS
    histograms = _compute_histograms(
        hashes.selectExpr("*", "0L AS parent"), shift, ranges=1
    )
    counts = {
        label: sum(bucket.size for bucket in buckets)
        for (label, _), buckets in histograms.items()
    }
    pending_cuts = [
        (label, 0, rank)
        for label, sizes in get_leading_sizes(counts).items()
        for rank in accumulate(sizes)
        if rank < counts[label]
    ]
    cuts = {label: [] for label in counts}
    while True:
        unresolved_cuts = []
        for label, parent, rank in pending_cuts:
            bucket, rank = _find_bucket_by_rank(histograms[label, parent], rank)
            if rank == 0 or bucket.lowest == bucket.highest:
                cuts[label].append(bucket.lowest)
            else:
                unresolved_cuts.append((label, bucket.prefix, rank))
        if not unresolved_cuts:
            return Stratification(
                parts,
                list(cuts),
                [sorted(class_cuts) for class_cuts in cuts.values()],
                seed,
            )
        bucket_keys = ", ".join(
            f"({label}L, {parent}L)" for label, parent, _ in unresolved_cuts
        )
        bucketed = hashes.selectExpr("*", f"shiftright(_draw, {shift}) AS parent")
        pending_cuts = unresolved_cuts
        shift = max(shift - _BITS_PER_PASS, 0)
        histograms = _compute_histograms(
            bucketed.where(f"(label, parent) IN ({bucket_keys})"),
            shift,
            ranges=len(parts),
        )


def _compute_histograms(
    hashes: DataFrame, shift: int, ranges: int
) -> dict[tuple[int, int], list[Row]]:
    """Return the sub-buckets of each class and parent bucket, sorted by hash prefix."""
    buckets = hashes.groupBy(
        "label", "parent", *aliased_columns(prefix=f"shiftright(_draw, {shift})")
    ).agg(*aliased_columns(size="count(*)", lowest="min(_draw)", highest="max(_draw)"))
    histograms = defaultdict(list)
    for bucket in sorted(collect_per_class(buckets, ranges << _BITS_PER_PASS)):
        histograms[bucket.label, bucket.parent].append(bucket)
    return histograms


def _find_bucket_by_rank(buckets: list[Row], rank: int) -> tuple[Row, int]:
    """Return the bucket containing the row at a 0-based rank, and that row's rank within the bucket."""
    for bucket in buckets:
        if rank < bucket.size:
            return bucket, rank
        rank -= bucket.size
    raise RuntimeError("the table changed while it was being split")
