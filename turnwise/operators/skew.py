"""Hot key detection and salted joins for skewed data.

A key is hot if its rows exceed one slice. A slice is ``SLICE_ROWS`` rows, increased as needed to
keep the slice count within ``MAX_SLICES``. Hot keys are detected from a sample of bounded size.
Sampling only affects how rows are partitioned, never the results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from turnwise.session import cached

SLICE_ROWS = 20_000
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 32
MAX_SALTS = 4_096


def key_hash(keys: Sequence[str]) -> Column:
    """Hash any number of key columns, which may be null, to a single value."""
    return xxhash64(lit(0), *keys)


def summarise_sample(
    rows: DataFrame, summarise: Callable[[DataFrame], DataFrame]
) -> list[Row]:
    """Summarise about ``SAMPLES_PER_SLICE`` rows per slice; return [] if all rows fit in one slice.

    ``rows`` is read once. For very large tables, the sample is downsampled further.
    """
    with cached(rows.sample(SAMPLES_PER_SLICE / SLICE_ROWS, seed=0)) as sample:
        num_slices = sample.count() / SAMPLES_PER_SLICE
        if num_slices <= 1:
            return []
        return summarise(
            sample.sample(min(MAX_SLICES / num_slices, 1.0), seed=1)
        ).collect()


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot key values and the number of salt buckets each is split into."""

    keys: Sequence[str]
    hashes: Sequence[int] = ()
    ways: int = 1

    def contains_row(self) -> Column:
        """Return whether the row has a hot key."""
        return key_hash(self.keys).isin(*self.hashes)

    def salt(self, row_id: str) -> Column:
        """Return the row's salt, which is always 0 unless its key is hot."""
        return pmod(xxhash64(row_id), self._parts()).cast("int")

    def all_salts(self) -> Column:
        """Explode the key's salt values to replicate a row on the other side of a salted join."""
        return explode(sequence(lit(0), self._parts() - 1))

    def _parts(self) -> Column:
        return when(self.contains_row(), self.ways).otherwise(1)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find up to ``MAX_SLICES`` values of ``keys`` whose rows exceed one slice."""

    def get_hot_key_counts(sample: DataFrame) -> DataFrame:
        return sample.groupBy("key").count().filter(col("count") > SAMPLES_PER_SLICE)

    counts = dict(
        summarise_sample(rows.select(key_hash(keys).alias("key")), get_hot_key_counts)
    )
    num_salts = max(counts.values(), default=0) // SAMPLES_PER_SLICE + 1
    return HotKeys(keys, sorted(counts), min(num_salts, MAX_SALTS))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match each other.

    The result has the key columns of ``left`` only.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    max_fact_rows: int | None = None,
) -> DataFrame:
    """Left-join ``facts`` to a ``lookup`` with one row per key, using null-safe equality.

    Fact rows with a hot key are salted by ``row_id``, and only those keys' lookup rows are
    replicated. Adaptive query execution cannot handle this skew when the lookup is aggregated on
    the join key. Hot key detection is skipped if ``max_fact_rows`` fits in one slice.
    """
    fits_one_slice = max_fact_rows is not None and max_fact_rows <= SLICE_ROWS
    hot_keys = HotKeys(keys) if fits_one_slice else find_hot_keys(facts, keys)
    if not hot_keys.hashes:
        return null_safe_join(facts, lookup, keys, "left")
    salted_facts = facts.withColumn("_salt", hot_keys.salt(row_id))
    salted_lookup = lookup.withColumn("_salt", hot_keys.all_salts())
    return null_safe_join(salted_facts, salted_lookup, [*keys, "_salt"], "left").drop(
        "_salt"
    )
