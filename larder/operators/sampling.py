"""Deterministic, seeded sampling that is independent of storage layout and partitioning."""

from pyspark.sql import DataFrame

from larder.functions.sql import literal

SEED = 42


def random_draw(key: str, salt: str, seed: int = SEED) -> str:
    """Return SQL for a pseudo-random 64-bit hash of the key. Different salts give independent values."""
    return f"xxhash64({seed}, {literal(salt)}, {key})"


def sample_per_group(
    df: DataFrame, group_col: str, key: str, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rows from each group, and number them by key as ``sample_no``.

    Each task keeps only the rows with its lowest hashes before the shuffle, so large groups do not cause skew.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {group_col} ORDER BY {random_draw(key, 'sample', seed)})"
    return (
        df.selectExpr("*", f"{rank_expr} AS _place")
        .where(f"_place <= {sample_size}")
        .selectExpr(
            "* EXCEPT (_place)",
            f"row_number() OVER (PARTITION BY {group_col} ORDER BY {key}) AS sample_no",
        )
    )
