"""Detect benchmark contamination in training documents.

A benchmark item is a few dozen words while a document may be book-length, so Jaccard similarity
is not meaningful. Containment is used instead: the fraction of the item's shingles in the document.

Each item is sketched by its k smallest shingle hashes (bottom-k MinHash). Items are partitioned
by size, and each partition uses the k required by its largest item: more hashes than can be
missing from a document that still contains that item. A document of any length is therefore
guaranteed to hit the sketch of every item it contains, and it probes only the partitions whose
items it is large enough to contain. Candidates are then verified by exact shingle comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import union_by_name
from seatsweep.functions.ordering import sort_within_groups, running_sum
from seatsweep.llm.batches import (
    Columns,
    document_id,
    flat_map_texts,
    text_hash,
    sanitize_text,
    exclude_documents,
)
from seatsweep.llm.words import RaggedArray, WordSpans, concat_ranges, hash_shingles
from seatsweep.scratch import materialize, materialize_lookup

# Sketch hashes beyond the number allowed to be missing; a candidate must hit at least this many.
EXTRA_SKETCH_HASHES = 4
_MATCH_SCHEMA = "item_id long, item_shingles long, shared_shingles long"


@dataclass(frozen=True)
class ContaminationRule:
    """A document matches an item if it contains ``percent`` of the item's distinct word shingles.

    It must also contain at least ``min_shared`` of them, or all if the item has fewer. This
    prevents a common phrase from matching a short item when ``percent`` is low.

    The benchmark is broadcast in blocks of ``block_bytes`` of text (plus at most one item), and
    each block requires one scan of the corpus. Documents are never shuffled.
    """

    shingle_words: int = 5
    percent: int = 80
    min_shared: int = 1
    block_bytes: int = 16 << 20

    def needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of shared shingles required to match items of the given sizes."""
        return np.maximum(
            -(-self.percent * sizes // 100), np.minimum(sizes, self.min_shared)
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    Output columns are ``doc_id``, ``text_hash``, ``item_id``, ``item_shingles``,
    ``shared_shingles`` and ``containment``. Matching ignores case, punctuation and whitespace, and
    texts are never truncated. Documents and items that are null, empty or shorter than a shingle
    never match. Null ids are preserved. Duplicate document rows produce duplicate matches, while
    item rows are deduplicated. Other columns are ignored, and empty input returns no rows.
    """
    matches = union_by_name(
        _match_benchmark_items(docs, block, rule)
        for block in _blocks(benchmark, rule.block_bytes)
    )
    return matches.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def drop_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by `find_contamination`, preserving all columns."""
    contaminated_keys = (
        find_contamination(docs, benchmark, rule)
        .select("doc_id", "text_hash")
        .distinct()
    )
    return exclude_documents(docs, materialize_lookup(contaminated_keys))


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(F.col("item_id").cast("long"), sanitize_text()).distinct()
    item_bytes = F.octet_length("text") + 8
    total_bytes = items.agg(F.zeroifnull(F.sum(item_bytes))).first()[0]
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    with_offsets = (
        sort_within_groups(items, ["item_id", "text"])
        .scan(end=running_sum(item_bytes))
        .rows
    )
    for start in range(0, total_bytes, block_bytes):
        yield with_offsets.where(
            F.col("end").between(start + 1, start + block_bytes)
        ).toArrow()


def _match_benchmark_items(
    docs: DataFrame, items: pa.Table, rule: ContaminationRule
) -> DataFrame:
    search = _BenchmarkIndex(items, rule).search
    return materialize(
        flat_map_texts(docs, search, _MATCH_SCHEMA, document_id(), text_hash())
    )


def _words(texts: pa.Array) -> WordSpans:
    return WordSpans.without_punctuation(pc.utf8_lower(texts))


class _SizePartition:
    """MinHash sketches of similarly sized items, sorted by hash for lookup."""

    def __init__(
        self, shingle_sets: RaggedArray, items: np.ndarray, rule: ContaminationRule
    ) -> None:
        sizes = shingle_sets.sizes[items]
        max_missing = sizes - rule.needed(sizes)
        sketch_sizes = np.minimum(sizes, max_missing.max() + EXTRA_SKETCH_HASHES)
        hashes = shingle_sets.values[
            concat_ranges(shingle_sets.bounds[items], sketch_sizes)
        ]
        order = np.argsort(hashes)
        self._items = items
        self.hashes = hashes[order]
        self._holders = np.repeat(np.arange(len(items)), sketch_sizes)[order]
        self._hits_needed = sketch_sizes - max_missing
        self.smallest_document = rule.needed(sizes.min())

    def candidates(
        self, docs: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return (document, item) pairs with enough hits, given distinct (document, hash) pairs."""
        starts = np.searchsorted(self.hashes, hashes)
        counts = np.searchsorted(self.hashes, hashes, "right") - starts
        pairs = (
            np.repeat(docs, counts) * len(self._items)
            + self._holders[concat_ranges(starts, counts)]
        )
        pairs, hits = np.unique(pairs, return_counts=True)
        docs, item_indices = np.divmod(pairs, len(self._items))
        is_candidate = hits >= self._hits_needed[item_indices]
        return zip(
            docs[is_candidate].tolist(),
            self._items[item_indices[is_candidate]].tolist(),
        )


class _BenchmarkIndex:
    """Search index over one benchmark block, partitioned by item size in powers of two."""

    def __init__(self, items: pa.Table, rule: ContaminationRule) -> None:
        self._rule = rule
        self._ids = items["item_id"].combine_chunks()
        self._words = _words(items["text"].combine_chunks())
        shingle_sets = hash_shingles(
            self._words.hashes(), rule.shingle_words
        ).distinct()
        size_buckets = np.frexp(shingle_sets.sizes)[1]
        self._partitions = [
            _SizePartition(shingle_sets, np.flatnonzero(size_buckets == bucket), rule)
            for bucket in np.unique(size_buckets[shingle_sets.sizes > 0])
        ]
        # A sparse lookup table on the low bits filters out most document hashes in one step.
        self._slot_mask = (1 << (len(shingle_sets.values).bit_length() + 3)) - 1
        self._is_slot_used = np.zeros(self._slot_mask + 1, bool)
        for partition in self._partitions:
            self._is_slot_used[partition.hashes.view(np.int64) & self._slot_mask] = True

    def search(self, texts: pa.Array) -> tuple[np.ndarray, Columns]:
        """Return the verified matches for a batch of documents."""
        words = _words(texts)
        get_doc_shingles = lru_cache(maxsize=1)(
            lambda doc: self._exact_shingles(words, doc)
        )
        overlaps = []
        for doc, item in sorted(self._candidates(words)):
            item_shingles = self._exact_shingles(self._words, item)
            overlaps.append(
                (
                    doc,
                    item,
                    len(item_shingles),
                    len(item_shingles & get_doc_shingles(doc)),
                )
            )
        docs, items, sizes, shared_counts = (
            np.array(overlaps, np.int64).reshape(-1, 4).T
        )
        is_match = shared_counts >= self._rule.needed(sizes)
        return docs[is_match], {
            "item_id": self._ids.take(items[is_match]),
            "item_shingles": sizes[is_match],
            "shared_shingles": shared_counts[is_match],
        }

    def _candidates(self, words: WordSpans) -> Iterator[tuple[int, int]]:
        hashes = hash_shingles(words.hashes(), self._rule.shingle_words)
        slots = hashes.values.view(np.int64) & self._slot_mask
        probes = hashes.where(self._is_slot_used[slots]).distinct()
        docs = probes.rows
        for partition in self._partitions:
            is_large_enough = hashes.sizes[docs] >= partition.smallest_document
            yield from partition.candidates(
                docs[is_large_enough], probes.values[is_large_enough]
            )

    def _exact_shingles(self, words: WordSpans, row: int) -> set[tuple[str, ...]]:
        tokens = words.spelled(np.arange(*words.bounds[row : row + 2])).to_pylist()
        return set(
            zip(*(tokens[offset:] for offset in range(self._rule.shingle_words)))
        )
