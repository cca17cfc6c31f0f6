"""SimHash fingerprinting and Hamming distance search using only built-in DataFrame functions."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    shiftleft,
    when,
)

from tickstrata.llm.frames import broadcast_if_small

# Counter width. One more bit would make the generated Java method too long for the JVM to compile.
COUNT_BITS = 5
MAX_FEATURES = 2**COUNT_BITS - 1
# Wide blocks produce fewer candidate pairs. Narrow blocks need far fewer bit-flip variants in the index.
WIDE_BLOCKS, NARROW_BLOCKS = 4, 6
INDEX_ROWS_TO_BROADCAST = 2_000_000


def with_simhash(rows: DataFrame) -> DataFrame:
    """Replace ``features`` (up to ``MAX_FEATURES`` hashes) with ``fingerprint``, their bitwise majority.

    The 64 counters are bit-sliced: a column in bit plane ``n`` adds ``2 ** n`` to the counter of each of
    its set bits. Full adders reduce every plane to one column, leaving the majority in the top plane.
    Missing features are padded alternately with all zeros and all ones to avoid biasing the result.
    """
    passthrough_cols = [name for name in rows.columns if name != "features"]
    planes = [
        [
            coalesce(get("features", i), lit(-(i % 2)).cast("long"))
            for i in range(MAX_FEATURES)
        ]
    ]
    while len(planes) < COUNT_BITS or not planes[COUNT_BITS - 1]:
        plane_cols = [
            [f"_bits_{weight}_{i}" for i in range(len(plane))]
            for weight, plane in enumerate(planes)
        ]
        rows = rows.select(
            *passthrough_cols,
            *(
                bits.alias(name)
                for bits, name in zip(sum(planes, []), sum(plane_cols, []))
            ),
        )
        planes = [[] for _ in range(COUNT_BITS)]
        for weight, pending_cols in enumerate(plane_cols):
            while len(pending_cols) >= 3:
                a, b, c = (col(pending_cols.pop()) for _ in range(3))
                planes[weight].append(a.bitwiseXOR(b).bitwiseXOR(c))
                planes[weight + 1].append(
                    a.bitwiseAND(b).bitwiseOR(a.bitwiseOR(b).bitwiseAND(c))
                )
            planes[weight] += map(col, pending_cols)
    return rows.select(*passthrough_cols, planes[-1][0].alias("fingerprint"))


def _block_bits(n_blocks: int) -> int:
    """Return the block width in bits. The last block may be narrower."""
    return -(-64 // n_blocks)


def _bit_flip_masks(radius: int, n_blocks: int) -> list[int]:
    """Return all block-width XOR masks with at most ``radius // n_blocks`` bits set.

    Any pair within the radius differs by one of these masks in at least one block.
    """
    bits = [1 << bit for bit in range(_block_bits(n_blocks))]
    return [
        sum(flipped)
        for count in range(radius // n_blocks + 1)
        for flipped in combinations(bits, count)
    ]


def count_index_rows(n_stored: int, radius: int, n_blocks: int) -> int:
    """Return the row count of the index built by ``join_within_radius``, before grouping by key."""
    return n_stored * n_blocks * len(_bit_flip_masks(radius, n_blocks))


def _choose_block_count(n_stored: int, radius: int) -> int:
    """Return the block count with the smaller index if it can be broadcast, otherwise the more selective one."""
    n_rows, n_blocks = min(
        (count_index_rows(n_stored, radius, n_blocks), n_blocks)
        for n_blocks in (WIDE_BLOCKS, NARROW_BLOCKS)
    )
    return n_blocks if n_rows <= INDEX_ROWS_TO_BROADCAST else WIDE_BLOCKS


def _block(fingerprint: Column, block_idx: Column, n_blocks: int) -> Column:
    width = _block_bits(n_blocks)
    return call_function(
        "shiftrightunsigned", fingerprint, block_idx * width
    ).bitwiseAND((1 << width) - 1)


def _with_block_keys(rows: DataFrame, fingerprint: str, n_blocks: int) -> DataFrame:
    table_id = (col("size") * n_blocks + col("block")).cast("long")
    join_key = shiftleft(table_id, _block_bits(n_blocks)).bitwiseOR(
        _block(col(fingerprint), col("block"), n_blocks)
    )
    return rows.withColumn("block", explode(lit(list(range(n_blocks))))).withColumn(
        "key", join_key
    )


def join_within_radius(
    probes: DataFrame, stored: DataFrame, n_stored: int, radius: int
) -> DataFrame:
    """Join each probe's ``fingerprint`` to every ``stored_fingerprint`` of equal ``size`` within the Hamming radius.

    Uses multi-index hashing (Norouzi, Punjani and Fleet, 2012). A matching pair differs by at most
    ``radius // n_blocks`` bits in some block, so the stored side is indexed under all such variants of its
    blocks. Each pair is emitted once, for its first matching block. The block count does not affect the result.
    """
    n_blocks = _choose_block_count(n_stored, radius)
    index = _with_block_keys(stored, "stored_fingerprint", n_blocks)
    index = index.withColumn(
        "flip",
        explode(from_json(lit(str(_bit_flip_masks(radius, n_blocks))), "array<long>")),
    )
    index = index.select(
        col("key").bitwiseXOR(col("flip")).alias("key"), "stored_fingerprint"
    )
    # Group by key to save memory: a fingerprint takes 8 bytes in an array but several times that as a hash table row.
    index = index.groupBy("key").agg(collect_list("stored_fingerprint").alias("packed"))
    index = broadcast_if_small(
        index, count_index_rows(n_stored, radius, n_blocks), INDEX_ROWS_TO_BROADCAST
    )
    candidates = _with_block_keys(probes, "fingerprint", n_blocks).join(index, "key")
    diff_bits = col("fingerprint").bitwiseXOR(col("stored_fingerprint"))
    matching_blocks = (
        when(bit_count(_block(diff_bits, lit(i), n_blocks)) <= radius // n_blocks, i)
        for i in range(n_blocks)
    )
    is_first_match = (bit_count(diff_bits) <= radius) & (
        col("block") == coalesce(*matching_blocks)
    )
    return (
        candidates.withColumn("stored_fingerprint", explode("packed"))
        .filter(is_first_match)
        .drop("key", "block", "packed")
    )
