"""Deterministic sampling of cells by lowest hash, independent of input order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understudy.functions.expressions import Sql, quoted
from understudy.operators.cells import COLUMN_KEY, beside
from understudy.operators.frames import summarize

# Caps the number of broadcast cutoffs. A column without one is ranked in full, with the same result.
_MAX_CUTOFFS = 100_000

DIGEST = "sha2(value, 256)"
# A cutoff is a digest prefix with as many hex digits as fit in a long.
_DIGITS = 15


def sample_values(cells: DataFrame, sample_size: int) -> DataFrame:
    """Sample the ``sample_size`` distinct values with the lowest SHA-256 from each column.

    Adds a 1-based ``sample_rank``. Deduplicating first would shuffle the entire input. Instead, an
    initial scan computes an upper bound on the sampled digests, and only the few values within that
    cutoff are deduplicated and ranked.
    """
    values = cells.selectExpr(*COLUMN_KEY, "value")
    candidates = (
        values.join(
            F.broadcast(_compute_cutoffs(values, sample_size)), COLUMN_KEY, "left"
        )
        .filter(f"_cut_off IS NULL OR left({DIGEST}, {_DIGITS}) <= _cut_off")
        .drop("_cut_off")
    )
    return sample_by_digest(candidates.distinct(), sample_size)


def sample_by_digest(values: DataFrame, sample_size: int) -> DataFrame:
    """Sample already deduplicated cells like ``sample_values``, in a single scan."""
    return top_n_per_column(values, DIGEST, sample_size)


def sample_cells(
    cells: DataFrame, row_key: Sequence[str], counts: DataFrame, sample_size: int
) -> DataFrame:
    """Uniformly sample ``sample_size`` cells per column by hashing the unique ``row_key``.

    ``counts`` holds the number of ``cells`` per column. It sets a hash threshold with a margin of
    ten standard deviations, so little more than the sample itself is shuffled.
    """
    row_hash = f"xxhash64({', '.join(map(quoted, row_key))})"
    candidates = beside(cells, counts).filter(
        f"({row_hash} / pow(2, 64) + 0.5) * cells <= {sample_size + 10 * sample_size**0.5 + 100}"
    )
    return top_n_per_column(candidates.drop("cells"), row_hash, sample_size)


def top_n_per_column(cells: DataFrame, order_by: Sql, n: int) -> DataFrame:
    """Return each column's first ``n`` rows by ``order_by``, with their ``sample_rank``.

    Each task shuffles only its local top ``n`` rows per column.
    """
    rank = (
        f"row_number() OVER (PARTITION BY table_name, column_name ORDER BY {order_by})"
    )
    return cells.selectExpr("*", f"{rank} AS sample_rank").filter(f"sample_rank <= {n}")


def _compute_cutoffs(values: DataFrame, sample_size: int) -> DataFrame:
    """Compute a per-column cutoff with at least ``sample_size`` distinct digests at or below it.

    Digests are assigned to a fixed number of buckets, whose minima are distinct and are aggregated
    map-side. The ``sample_size``-th lowest minimum is a valid cutoff. Any subset of the values also
    gives a valid but looser cutoff, so a cheap hash selects 1/16 of them for SHA-256 hashing here.
    All values are then compared with the cutoff, so the sample is still exact.
    """
    digest_prefixes = values.filter("xxhash64(value) & 15 = 0").selectExpr(
        *COLUMN_KEY, f"bigint(conv(left({DIGEST}, {_DIGITS}), 16, 10)) AS number"
    )
    bucket_minima = summarize(
        digest_prefixes,
        [*COLUMN_KEY, f"number % {4 * sample_size}"],
        lowest="min(number)",
    )
    return (
        summarize(
            bucket_minima,
            COLUMN_KEY,
            bound=f"get(sort_array(collect_list(lowest)), {sample_size - 1})",
        )
        .filter("bound IS NOT NULL")
        .selectExpr(*COLUMN_KEY, f"format_string('%0{_DIGITS}x', bound) AS _cut_off")
        .orderBy("_cut_off")
        .limit(_MAX_CUTOFFS)
    )
