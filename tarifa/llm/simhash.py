"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tarifa.llm.components import connected_components
from tarifa.session import materialize

BITS = 64
HASH_SEED = 42
# Buckets up to this size are compared pair by pair, larger ones through shared neighbours.
PAIRED_BUCKET = 32
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's 64-bit SimHash: bit i is set if over half of its shingles' hashes have it.

    Words are runs of non-white-space in the text with A-Z lower-cased. A text
    with fewer words than a shingle is one shingle; one without words has
    fingerprint 0.
    """
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(joined))
    k = min(shingle_words, len(starts))
    starts, ends = starts[: len(starts) - k + 1].tolist(), ends[k - 1 :].tolist()
    shingles = map(joined.__getitem__, map(slice, starts, ends))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts))
    majority = _bit_counts(hashes) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set: eight byte-wide counters per word, emptied every 255 hashes."""
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    counts = np.zeros((8, 8), np.int64)
    for bit in range(8):
        sums = ((padded >> np.uint64(bit)) & _LANES).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint`` (the 64 bits as BIGINT) of every row."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, keys, texts = part.columns
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([ids, keys, pa.array(prints.view(np.int64))], ["doc_id", "text_key", "fingerprint"])

    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(batches, "doc_id bigint, text_key bigint, fingerprint bigint")


def _segment_masks(max_distance: int) -> list[int]:
    """The fingerprint cut into 2d+1 segments, as bit masks."""
    edges = [i * BITS // (2 * max_distance + 1) for i in range(2 * max_distance + 2)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _chain_mask(start: int, length: int, max_distance: int) -> int:
    masks = _segment_masks(max_distance)
    return _signed(sum(masks[(start + i) % len(masks)] for i in range(length)))


def _within_budgets(start: int, max_distance: int) -> Column:
    """True if the differing bits of ``a`` and ``b`` fit the budget of each chain of segments from ``start``."""
    segments = 2 * max_distance + 1
    fits = F.lit(True)
    for length in range(min(3, segments), segments + 1):
        differing = F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(F.lit(_chain_mask(start, length, max_distance)))
        fits = fits & (F.bit_count(differing) <= length * max_distance // segments)
    return fits


def _flipped(value: Column, radius: int) -> Column:
    """All fingerprints within ``radius`` bits of ``value``."""
    flips = F.array(*[F.lit(_signed(1 << i)) for i in range(BITS)])
    ball = F.array(value)
    for _ in range(radius):
        ball = F.array_distinct(
            F.concat(ball, F.flatten(F.transform(ball, lambda x: F.transform(flips, lambda f: x.bitwiseXOR(f)))))
        )
    return ball


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at ``max_distance`` or fewer differing bits.

    The 64 bits form a ring of 2d+1 segments. If two fingerprints differ in at
    most d bits, then from some segment on, each chain of l segments differs in
    at most l*d/(2d+1) bits; so the first two segments of that chain are equal.
    Fingerprints are bucketed by each pair of neighbouring segments, and pairs
    within a bucket must fit the budget of every longer chain; the last chain is
    the whole fingerprint, so it is the full distance check.

    Buckets that grew large, as with thousands of slightly edited copies, give
    no pairs. There each fingerprint announces itself at all values within d/2
    bits and asks at all values within the other half, and all that meet at a
    value are linked to one that announced itself there. That links the same
    fingerprints with a number of rows in proportion to the bucket.
    """
    segments = 2 * max_distance + 1
    starts = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(start).alias("start"),
                    F.col("fingerprint").bitwiseAND(F.lit(_chain_mask(start, min(2, segments), max_distance))).alias("key"),
                )
                for start in range(segments)
            ]
        )
    )
    entries = fingerprints.select("fingerprint", starts.alias("e")).select("fingerprint", "e.start", "e.key")
    sizes = entries.groupBy("start", "key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = materialize(entries.join(sizes, ["start", "key"]), "simhash-buckets")

    small = buckets.where(F.col("n") <= PAIRED_BUCKET)
    left = small.select("start", "key", F.col("fingerprint").alias("a"))
    right = small.select("start", "key", F.col("fingerprint").alias("b"))
    fits = F.lit(False)
    for start in range(segments):
        fits = fits | ((F.col("start") == start) & _within_budgets(start, max_distance))
    pairs = left.join(right, ["start", "key"]).where("a < b").where(fits).select("a", "b")

    near = max_distance // 2
    large = buckets.where(F.col("n") > PAIRED_BUCKET).select("fingerprint").distinct()
    homes = large.select(F.explode(_flipped(F.col("fingerprint"), near)).alias("value"), "fingerprint")
    homes = homes.groupBy("value").agg(F.min("fingerprint").alias("b"))
    asks = large.select(F.col("fingerprint").alias("a"), F.explode(_flipped(F.col("fingerprint"), max_distance - near)).alias("value"))
    return pairs.unionByName(asks.join(homes, "value").where("a <> b").select("a", "b")).distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group near-duplicate documents, with one result row per row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits. ``component_id`` is the smallest ``doc_id`` reachable
    over links, the document itself included. Equal texts share a fingerprint
    and meet in one aggregate row before anything is compared.

    NULL and empty texts have fingerprint 0 and are linked like any other. A row
    with a NULL ``doc_id`` gets its group's smallest id, or NULL if the group
    has none. Repeated rows each keep their row. Other columns are ignored.
    ``text_key`` (a hash of the text) and ``component`` (the group's smallest
    fingerprint) identify a row's text and group where ids are missing.
    """
    prints = materialize(simhash_fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = materialize(
        distinct.join(roots, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")),
        "fingerprints",
    )
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id", "component")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest ``doc_id``.

    All columns are kept. Of repeated rows one stays. A row without ``doc_id``
    stays only if no row of its group has one.
    """
    groups = materialize(simhash_groups(docs, shingle_words, max_distance), "near-duplicates")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    kept = groups.groupBy("component").agg(F.min(order).alias("k")).select("k.doc_id", "k.text_key")
    columns = [F.col(c) for c in docs.columns]
    keyed = docs.select(F.struct(*columns).alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
    same = keyed["id"].eqNullSafe(kept["doc_id"]) & (keyed["key"] == kept["text_key"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["id", "key"]).select("row.*")
