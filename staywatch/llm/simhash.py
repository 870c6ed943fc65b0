"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. If two fingerprints are within Hamming distance four,
either one segment is equal or two segments differ by one bit each. A fingerprint is therefore assigned
one bucket per segment and, for each segment pair, one bucket per combination of their Golay keys: about
33 in total. Near-duplicates always share a bucket; unrelated pairs collide at a rate of 1 in 40,000.

With billions of fingerprints, random collisions alone make every bucket oversized. These buckets are subdivided by
applying the same pigeonhole argument to the segments outside their key, which prunes over 97% of unrelated pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from staywatch.functions.literals import array_literal
from staywatch.llm import golay
from staywatch.llm.arrays import offsets_to_run_ids, is_run_start
from staywatch.llm.batches import Columns, with_computed_columns, map_partitions
from staywatch.llm.components import connected_components, union_components
from staywatch.llm.joins import join_to_texts
from staywatch.llm.words import LOWERCASE_SPLIT_ON_WHITESPACE, Words
from staywatch.operators.lookup import left_join_lookup, table_bytes
from staywatch.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
TABLE_SHIFT = 2 * golay.INDEX_BITS
CHUNK_ROWS = 1024
# The segments that form each hash table's key, indexed by table ID.
TABLES = [
    key_segments for size in (1, 2) for key_segments in combinations(SEGMENTS, size)
]


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bits set in more than half of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle is treated as
    a single shingle. Text that is null or has no words gets a fingerprint of zero.
    """
    return with_computed_columns(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``fingerprint``, ``component_id`` and ``root`` per input row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and ``root`` is its smallest fingerprint, which identifies the group
    even when IDs are duplicated. Texts without words are grouped like any others. Rows with a null ``doc_id``
    are included, but ``component_id`` is null only if every ID in the group is null.
    """
    fingerprints = materialize(
        with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
    )
    distinct = materialize(distinct)
    roots = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance)
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    # Most groups are singletons, so the lookup only includes groups with multiple documents.
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("rows").alias("size")
    )
    duplicates = left_join_lookup(
        with_roots, components.filter("size > 1"), ["root"]
    ).filter("size > 1")
    labeled = left_join_lookup(
        fingerprints,
        duplicates.select("fingerprint", "component_id", "root"),
        ["fingerprint"],
    )
    singleton_defaults = {
        "component_id": coalesce("component_id", "doc_id"),
        "root": coalesce("root", "fingerprint"),
    }
    return labeled.withColumns(singleton_defaults)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Rows that share an ID are distinguished by fingerprint, so each group still yields exactly one row.
    """
    groups = materialize(near_duplicate_groups(docs, shingle_words, max_distance))
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    id_flags = groups.groupBy("doc_id").agg(
        (F.count("*") > 1).alias("repeated"), bool_or(is_canonical).alias("leads")
    )
    flagged_ids = materialize(id_flags.filter("repeated OR NOT leads"))
    canonical_docs = join_to_texts(
        docs, flagged_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    ambiguous_ids = flagged_ids.filter("leads").select("doc_id")
    if ambiguous_ids.isEmpty():
        return canonical_docs
    candidates = join_to_texts(docs, ambiguous_ids, ["doc_id"], "left_semi")
    candidates = with_fingerprint(
        candidates.select("doc_id", "text", struct("*").alias("row")), shingle_words
    )
    candidates = join_to_texts(
        candidates,
        groups.filter(is_canonical).distinct(),
        ["doc_id", "fingerprint"],
        "inner",
    )
    deduplicated = candidates.groupBy("root").agg(
        min_by("row", xxhash64("text")).alias("row")
    )
    return canonical_docs.unionByName(deduplicated.select("row.*"))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connected components as all pairs within ``max_distance``.

    Expects distinct fingerprints. Each bucket's candidate pairs are generated and verified within a task,
    which returns a spanning forest instead of every pair. Skewed buckets are subdivided first, and any
    that remain skewed are split into tiles of bounded size.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the Golay keys cover distances from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    tiles = (
        _assign_tiles(assign_buckets(fingerprints))
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
    )
    return map_partitions(
        tiles,
        partial(_verify_tiles, max_distance=max_distance),
        "node bigint, root bigint",
    )


def assign_buckets(fingerprints: DataFrame) -> DataFrame:
    """Return one ``(fingerprint, bucket)`` row for each bucket a fingerprint belongs to."""
    return map_partitions(
        fingerprints, partial(map, _compute_buckets), "fingerprint bigint, bucket int"
    )


def _compute_buckets(batch: pa.RecordBatch) -> Columns:
    fingerprints = batch["fingerprint"].to_numpy()
    segments = [fingerprints >> offset & (2**width - 1) for offset, width in SEGMENTS]
    tables = [segment[:, None] for segment in segments]
    for left, right in combinations(map(golay.fuzzy_keys, segments), 2):
        tables.append(
            (left[:, :, None] << golay.INDEX_BITS | right[:, None, :]).reshape(
                -1, golay.MAX_KEYS**2
            )
        )
    # A pair with a missing key produces a negative bucket ID.
    buckets = np.hstack(
        [table_id << TABLE_SHIFT | keys for table_id, keys in enumerate(tables)]
    )
    rows, columns = np.nonzero(buckets >= 0)
    return [fingerprints[rows], buckets[rows, columns]]


def subdivide_buckets(bucket_rows: DataFrame) -> DataFrame:
    """Split each bucket into sub-buckets such that near-duplicate fingerprints still share at least one."""
    masks = array_literal(
        [_piece_masks(key_segments) for key_segments in TABLES], "array<bigint>"
    )
    with_masks = bucket_rows.withColumn(
        "mask", explode(get(masks, shiftright("bucket", TABLE_SHIFT)))
    )
    sub_bucket = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return with_masks.select("fingerprint", sub_bucket.alias("bucket"))


def _piece_masks(key_segments: tuple[tuple[int, int], ...]) -> list[int]:
    """Split the bits outside ``key_segments`` into more masks than possible bit errors, so at least one matches.

    A two-segment table is only needed for pairs with a bit error in each segment, leaving two fewer elsewhere.
    """
    max_errors = (
        MAX_DISTANCE if len(key_segments) == 1 else MAX_DISTANCE - len(key_segments)
    )
    bits = np.concatenate(
        [
            offset + np.arange(width)
            for offset, width in SEGMENTS
            if (offset, width) not in key_segments
        ]
    )
    return [
        int(np.bitwise_or.reduce(1 << block))
        for block in np.array_split(bits, max_errors + 1)
    ]


def _assign_tiles(bucket_rows: DataFrame) -> DataFrame:
    """Return ``(bucket, tile, fingerprint)`` rows. Buckets that are not skewed get a single tile."""
    single_tile_cols = [
        col("bucket").cast("bigint"),
        lit(0).cast("bigint").alias("tile"),
        "fingerprint",
    ]
    skewed_buckets = materialize(_find_skewed_buckets(bucket_rows))
    if not (lookup_bytes := table_bytes(skewed_buckets)):
        return bucket_rows.select(single_tile_cols)
    joined = left_join_lookup(bucket_rows, skewed_buckets, ["bucket"], lookup_bytes)
    subdivided = materialize(subdivide_buckets(joined.filter(isnotnull("chunks"))))
    return (
        joined.filter(isnull("chunks"))
        .select(single_tile_cols)
        .union(_tile_skewed_buckets(subdivided))
    )


def _find_skewed_buckets(bucket_rows: DataFrame) -> DataFrame:
    return (
        bucket_rows.groupBy("bucket")
        .agg(ceil(F.count("*") / CHUNK_ROWS).alias("chunks"))
        .filter("chunks > 2")
    )


def _tile_skewed_buckets(bucket_rows: DataFrame) -> DataFrame:
    """Split skewed buckets into chunks and create one tile per pair of chunks. Other buckets get a single tile."""
    bucket_rows = left_join_lookup(
        bucket_rows, _find_skewed_buckets(bucket_rows), ["bucket"]
    ).fillna(1, ["chunks"])
    n_chunks = col("chunks")
    other_chunk = col("other")
    chunk = pmod(xxhash64("fingerprint"), n_chunks)
    paired = bucket_rows.withColumn("other", explode(sequence(lit(0), n_chunks - 1)))
    tile = least(chunk, other_chunk) * n_chunks + greatest(chunk, other_chunk)
    return paired.filter((chunk != other_chunk) | (n_chunks == 1)).select(
        "bucket", tile.alias("tile"), "fingerprint"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    words = Words.split(texts, LOWERCASE_SPLIT_ON_WHITESPACE)
    starts, stops, offsets = words.windows(shingle_words, short_texts_whole=True)
    hash_bytes = words.hashes(starts, stops).astype("<u8").view(np.uint8).reshape(-1, 8)
    # A 256-bin histogram per byte takes one eighth of the work of counting individual bits.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = offsets_to_run_ids(offsets) * 256
    histograms = (
        np.bincount(bin_offsets + column, minlength=len(texts) * 256)
        for column in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
    )
    majority = 2 * bit_counts > np.diff(offsets)[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    """Yield spanning edges from rows sorted by tile, buffering each batch's last tile in case it spans batches."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.flatnonzero(is_run_start(rows[0], rows[1])).max(initial=0)
        yield _spanning_forest(*rows[:, :last_tile_start], max_distance)
        buffered = rows[:, last_tile_start:]
    yield _spanning_forest(*buffered, max_distance)


def _spanning_forest(
    buckets: np.ndarray, tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Columns:
    nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = fingerprints.astype(np.uint64)
    continues_tile = np.append(~is_run_start(buckets, tiles), False)
    rows = np.arange(len(fingerprints))
    for offset in count(1):
        rows = rows[continues_tile[rows + offset]]
        if not len(rows):
            break
        matched_rows = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        roots = union_components(
            roots, row_to_node[matched_rows], row_to_node[matched_rows + offset]
        )
    is_non_root = roots != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[roots[is_non_root]]]
