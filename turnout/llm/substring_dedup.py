"""Substring deduplication: remove passages that also appear in an earlier document.

A window is a word n-gram of fixed length.

1. Prefilter: represent each window by an anchor, the minimum hash of its shorter n-grams. Equal
   windows have equal anchors, so only windows with a duplicate anchor are candidates.
2. Verify: partition the candidate documents into shards. Each shard emits one record per distinct
   window, regardless of frequency, and gets back the first document that contains it.
3. Merge: combine duplicate windows that are always consecutive within a shard into passages, and
   fetch their words from that first document.
4. Match: each shard compiles its passages into Aho-Corasick automata and scans its full documents.
   Only exact, word-for-word matches are removed.

An automaton contains only the passages in its own shard, so each document is scanned once rather
than once per shard. Documents without a duplicate anchor are skipped.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.arrays import (
    iter_chunks,
    ranges_to_mask,
    list_array,
    expand_group_indices,
    mix_hash,
    counts_to_offsets,
    find_runs,
)
from turnout.llm.buckets import (
    choose_bucket_count,
    assign_buckets,
    count_shared_keys,
    make_key_owners,
    map_buckets,
    pack_buckets,
    packed_schema,
    unpack_field,
)
from turnout.llm.tables import (
    Store,
    broadcast_if_small,
    select_id_and_text,
    join_as_struct,
    salted_join,
    scratch_tables,
    materialize,
    text_or_empty,
)
from turnout.llm.words import TokenizedTexts

WINDOW_WORDS = 50
SHARD_BYTES = 3 * 2**20
AUTOMATON_WORDS = 400_000

_TEXT_BYTES_PER_ANCHOR_BUCKET = 64 * 2**20
_SHARDS_PER_WINDOW_BUCKET = 4
_MAX_PASSAGE_WINDOWS = 2_000
_SPANS_TYPE = (
    "array<struct<first_word: long, n_words: long, start_byte: long, end_byte: long>>"
)
# One record per shard and window: its first occurrence, whether a later document contains it, and
# a lane ID. Windows at consecutive positions in a lane are always adjacent within that shard.
_WINDOW_DTYPES = {
    "hash": np.uint64,
    "doc_id": np.int64,
    "node": np.int64,
    "position": np.int32,
    "has_later": bool,
    "lane": np.int32,
    "shard": np.int32,
}
_MATCH_DTYPES = {
    "source": np.int64,
    "position": np.int32,
    "lane": np.int32,
    "shift": np.int32,
}


def find_duplicate_spans(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    automaton_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """Return ``doc_id, text_hash, spans`` for texts sharing a window with a lower-ID document.

    Words are split on ASCII whitespace and compared exactly. Spans are the maximal ranges covered
    by duplicate windows, in order, as zero-based word and byte offsets. Byte ranges include
    trailing whitespace. ``text_hash`` (``xxhash64``) distinguishes texts with the same ID.

    Duplicates within a document or between rows with the same ID are ignored. Rows with a null ID
    are neither searched nor used as sources. ``shard_bytes`` and ``automaton_words`` limit memory
    use and do not affect the result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    with scratch_tables(spark, "substring-dedup") as store:
        candidates = _prefilter_texts(
            select_id_and_text(docs).dropna(subset="doc_id"), window_words, store
        )
        n_bytes = candidates.agg(F.sum("n_bytes")).first()[0] or 0
        n_shards = choose_bucket_count(spark, n_bytes, shard_bytes)
        candidates = candidates.withColumn(
            "shard", F.pmod(F.xxhash64("node"), n_shards).cast("int")
        )
        passages = _find_duplicate_passages(candidates, window_words, n_shards, store)
        spans = (
            candidates.select(
                "shard", "doc_id", "text", F.xxhash64("text").alias("text_hash")
            )
            .groupBy("shard")
            .cogroup(passages.groupBy("shard"))
            .applyInArrow(
                lambda texts, shard_passages: _match_passages(
                    automaton_words, texts, shard_passages
                ),
                f"doc_id long, text_hash long, spans {_SPANS_TYPE}",
            )
        )
        return materialize(
            spans.dropDuplicates(["doc_id", "text_hash"]), "repeated-spans"
        )


def remove_duplicate_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS, **size_limits: int
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from ``text``.

    Keeps all rows and columns and preserves the formatting of the remaining text. Texts without
    spans, including nulls, are unchanged. Adds ``removed_spans`` and ``n_removed``, the number of
    words removed.
    """
    duplicates = find_duplicate_spans(docs, window_words, **size_limits)
    n_spans = duplicates.agg(F.sum(F.size("spans"))).first()[0] or 0
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64(text_or_empty())}
    joined = join_as_struct(
        docs, join_keys, broadcast_if_small(duplicates, n_spans), "left"
    )

    text = F.col("row.text")
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    segments = F.zip_with(
        F.array_prepend(spans["end_byte"], 0),
        F.array_append(spans["start_byte"], F.octet_length(text).cast("long")),
        lambda start, end: F.substring(
            text.cast("binary"), start + 1, end - start
        ).cast("string"),
    )
    deduped_text = F.when(F.col("spans").isNull(), text).otherwise(
        F.array_join(segments, "")
    )
    n_removed = F.aggregate(
        spans["n_words"], F.lit(0).cast("long"), lambda total, n: total + n
    )
    row = (
        F.col("row")
        .withField("text", deduped_text)
        .withField("removed_spans", spans)
        .withField("n_removed", n_removed)
    )
    return joined.select(row.alias("row")).select("row.*")


def _prefilter_texts(texts: DataFrame, window_words: int, store: Store) -> DataFrame:
    """Return texts with a duplicate anchor, adding a unique ``node`` ID and anchor ``starts``."""
    shared_anchors = count_shared_keys(
        texts,
        partial(_select_anchors, window_words),
        _TEXT_BYTES_PER_ANCHOR_BUCKET,
        list_all=False,
    )
    starts = store(
        shared_anchors.groupBy("doc_id").agg(F.collect_list("part").alias("starts"))
    )
    # For the broadcast size estimate, 16 positions take at most the space of one narrow row.
    estimated_size = starts.agg(F.sum(1 + F.size("starts") / 16)).first()[0] or 0
    return store(
        texts.join(broadcast_if_small(starts, estimated_size), "doc_id").withColumns(
            {"node": F.monotonically_increasing_id(), "n_bytes": F.octet_length("text")}
        )
    )


def _count_anchor_candidates(window_words: int) -> int:
    """Return the number of n-grams from which a window's anchor is selected."""
    return window_words - window_words // 3


def _select_anchors(
    window_words: int, docs: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the owner (document and position) and hash of each run of same-anchor windows."""
    words = TokenizedTexts(docs["text"])
    n_candidates = _count_anchor_candidates(window_words)
    ngram_size = window_words - n_candidates + 1
    min_hashes = words.hash_runs(np.arange(len(words) - ngram_size + 1), ngram_size)
    width = 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    rows, windows = words.windows(window_words)
    starts, lengths = find_runs(rows, min_hashes[windows])
    run_indices, offsets = expand_group_indices(-(-lengths // n_candidates))
    selected = starts[run_indices] + offsets * n_candidates
    rows, windows = rows[selected], windows[selected]
    owners = make_key_owners(
        docs["doc_id"].to_numpy()[rows], windows - words.first[rows], 1
    )
    return owners, mix_hash(min_hashes[windows])


def _find_duplicate_passages(
    candidates: DataFrame, window_words: int, n_shards: int, store: Store
) -> DataFrame:
    """Return an excerpt and its passages' word ranges for each shard and source document."""
    n_buckets = choose_bucket_count(
        candidates.sparkSession, n_shards, _SHARDS_PER_WINDOW_BUCKET
    )
    window_records = (
        candidates.select("shard", "doc_id", "node", "text", "starts")
        .groupBy("shard")
        .applyInArrow(
            lambda texts: _partition_windows(window_words, n_buckets, texts),
            packed_schema(*_WINDOW_DTYPES),
        )
    )
    matches = map_buckets(
        window_records,
        n_buckets,
        _find_first_occurrences,
        packed_schema(*_MATCH_DTYPES),
    )
    range_schema = "shard int, starts array<long>, lengths array<long>"
    merge_windows = partial(_merge_adjacent_windows, window_words)
    passage_ranges = store(
        map_buckets(matches, n_shards, merge_windows, f"{range_schema}, node long")
    )
    source_counts = store(
        passage_ranges.groupBy("node").agg(F.count("*").alias("n_rows"))
    )
    sources = candidates.select("node", "doc_id", "text").join(
        broadcast_if_small(source_counts), "node"
    )
    return salted_join(passage_ranges, sources, ["node"], "shard").mapInArrow(
        _extract_excerpts, f"{range_schema}, first_doc_id long, excerpt binary"
    )


def _partition_windows(window_words: int, n_buckets: int, texts: pa.Table) -> pa.Table:
    texts = texts.sort_by([("doc_id", "ascending"), ("node", "ascending")])
    words = TokenizedTexts(texts["text"])
    starts = texts["starts"].combine_chunks()
    anchor_starts = (
        words.first[starts.value_parent_indices().to_numpy()]
        + starts.flatten().to_numpy()
    )
    bounds = np.minimum(
        [anchor_starts, anchor_starts + _count_anchor_candidates(window_words)],
        len(words),
    )
    _, windows = words.windows(window_words)
    windows = windows[ranges_to_mask(len(words), *bounds)[windows]]
    rows = words.rows[windows]

    # Dictionary encoding assigns window IDs in order of first occurrence.
    encoded = pc.dictionary_encode(words.hash_runs(windows, window_words))
    hashes = encoded.dictionary.to_numpy()
    window_ids = encoded.indices.to_numpy()
    first_indices, _ = find_runs(np.maximum.accumulate(window_ids))
    last_rows = np.zeros(len(hashes), np.int64)
    np.maximum.at(last_rows, window_ids, rows)
    counts = np.bincount(window_ids)
    is_consecutive = (
        (np.diff(windows) == 1) & (np.diff(rows) == 0) & (np.diff(window_ids) == 1)
    )
    n_consecutive = np.bincount(window_ids[:-1][is_consecutive], minlength=len(hashes))
    is_lane_end = (n_consecutive != counts) | (n_consecutive != np.roll(counts, -1))

    doc_ids = texts["doc_id"].to_numpy()
    rows = rows[first_indices]
    windows = windows[first_indices]
    records = {
        "hash": hashes,
        "doc_id": doc_ids[rows],
        "node": texts["node"].to_numpy()[rows],
        "position": windows - words.first[rows],
        "has_later": doc_ids[last_rows] > doc_ids[rows],
        "lane": np.cumsum(is_lane_end) - is_lane_end,
        "shard": np.full(len(hashes), texts["shard"][0].as_py()),
    }
    # Bucket by a second hash so that a false match requires a collision in both.
    bucket_hashes = mix_hash(hashes ^ words.hash_runs(windows, window_words // 2))
    fields = {
        name: values.astype(_WINDOW_DTYPES[name]) for name, values in records.items()
    }
    return pa.table(pack_buckets((assign_buckets(bucket_hashes, n_buckets), fields)))


def _find_first_occurrences(rows: pa.Table) -> pa.RecordBatch:
    """Emit each window's first occurrence to every shard that contains it in a later document."""
    records = {
        name: unpack_field(rows, name, dtype) for name, dtype in _WINDOW_DTYPES.items()
    }
    order = np.lexsort((records["node"], records["doc_id"]))
    window_ids = pc.dictionary_encode(records["hash"][order]).indices.to_numpy()
    first_indices, _ = find_runs(np.maximum.accumulate(window_ids))
    source_indices = order[first_indices][window_ids]
    is_duplicate = records["has_later"][order] | (
        records["doc_id"][order] > records["doc_id"][source_indices]
    )
    duplicate_indices = order[is_duplicate]
    source_indices = source_indices[is_duplicate]
    matches = {
        "source": records["node"][source_indices],
        "position": records["position"][source_indices],
        "lane": records["lane"][duplicate_indices],
        "shift": records["position"][duplicate_indices]
        - records["position"][source_indices],
    }
    return pack_buckets((records["shard"][duplicate_indices], matches))


def _merge_adjacent_windows(window_words: int, rows: pa.Table) -> pa.RecordBatch:
    """Merge windows that are consecutive both in their source and throughout the shard."""
    source, position, lane, shift = (
        unpack_field(rows, *field) for field in _MATCH_DTYPES.items()
    )
    order = np.lexsort((position, source))
    source = source[order]
    position = position[order].astype(np.int64)
    gaps = position - np.arange(len(order))
    starts, n_windows = find_runs(
        source, gaps, lane[order], shift[order], position // _MAX_PASSAGE_WINDOWS
    )
    source_starts, n_passages = find_runs(source[starts])
    return pa.record_batch(
        {
            "shard": pa.repeat(rows["bucket"][0], len(source_starts)),
            "starts": list_array(position[starts], n_passages),
            "lengths": list_array(n_windows + window_words - 1, n_passages),
            "node": source[starts][source_starts],
        }
    )


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the words covered by each source text's passages, which may overlap."""
    for sources in iter_chunks(batches):
        words = TokenizedTexts(sources["text"])
        n_passages = sources["starts"].value_lengths().to_numpy()
        rows, _ = expand_group_indices(n_passages)
        starts = words.first[rows] + sources["starts"].flatten().to_numpy()
        in_passage = ranges_to_mask(
            len(words), starts, starts + sources["lengths"].flatten().to_numpy()
        )
        offsets = counts_to_offsets(in_passage)
        excerpt_words = list_array(
            words.values().filter(in_passage), np.diff(offsets[words.first])
        )
        yield pa.record_batch(
            {
                "shard": sources["shard"],
                "starts": list_array(
                    offsets[starts] - offsets[words.first[rows]], n_passages
                ),
                "lengths": sources["lengths"],
                "first_doc_id": sources["doc_id"],
                "excerpt": pc.binary_join(excerpt_words, b" "),
            }
        )


def _match_passages(
    automaton_words: int, texts: pa.Table, passages: pa.Table
) -> pa.Table:
    """Search a shard's texts for its passages with Aho-Corasick and merge matches into spans."""
    words = TokenizedTexts(texts["text"])
    excerpt_words = TokenizedTexts(passages["excerpt"])
    symbols = _encode_words(pa.concat_arrays([words.values(), excerpt_words.values()]))
    rows, _ = expand_group_indices(pc.list_value_length(passages["starts"]).to_numpy())
    starts = (
        len(words)
        + excerpt_words.first[rows]
        + pc.list_flatten(passages["starts"]).to_numpy()
    )
    lengths = pc.list_flatten(passages["lengths"]).to_numpy()
    first_doc_ids = passages["first_doc_id"].to_numpy()[rows]
    doc_ids = texts["doc_id"].to_numpy()

    is_duplicate = np.zeros(len(words), bool)
    for first, count in zip(*find_runs(np.cumsum(lengths) // automaton_words)):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_id in range(first, first + count):
            start = 2 * starts[passage_id]
            automaton.add_word(
                symbols[start : start + 2 * lengths[passage_id]], passage_id
            )
        automaton.make_automaton()
        matches = itertools.chain.from_iterable(
            automaton.iter(symbols[: 2 * len(words)])
        )
        last_symbols, matched_ids = np.fromiter(matches, np.int64).reshape(-1, 2).T
        match_ends = last_symbols // 2 + 1
        match_starts = match_ends - lengths[matched_ids]
        is_valid = words.rows[match_starts] == words.rows[match_ends - 1]
        is_valid &= doc_ids[words.rows[match_starts]] > first_doc_ids[matched_ids]
        is_duplicate |= ranges_to_mask(
            len(words), match_starts[is_valid], match_ends[is_valid]
        )

    spans = _mask_to_spans(words, is_duplicate)
    doc_spans = texts.select(["doc_id", "text_hash"]).append_column("spans", spans)
    return doc_spans.filter(pc.greater(spans.value_lengths(), 0))


def _encode_words(words: pa.Array) -> str:
    """Encode each distinct word as a unique pair of characters.

    The characters come from disjoint alphabets, so matches always start on a word boundary. The
    first alphabet is small because the automaton scans a state's transitions linearly.
    """
    word_ids = words.dictionary_encode().indices.to_numpy()
    code_points = np.column_stack([1 + word_ids % 128, 256 + word_ids // 128])
    return code_points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _mask_to_spans(words: TokenizedTexts, mask: np.ndarray) -> pa.ListArray:
    """Convert a boolean word mask into a list of contiguous spans for each text."""
    starts, lengths = find_runs(words.rows, mask)
    starts, lengths = starts[mask[starts]], lengths[mask[starts]]
    rows = words.rows[starts]
    next_word_starts = np.append(words.starts, len(words.data))[starts + lengths]
    fields = {
        "first_word": starts - words.first[rows],
        "n_words": lengths,
        "start_byte": words.starts[starts] - words.text_starts[rows],
        "end_byte": np.minimum(next_word_starts, words.text_starts[rows + 1])
        - words.text_starts[rows],
    }
    spans = pa.record_batch(fields).to_struct_array()
    return list_array(spans, np.bincount(rows, minlength=len(words.counts)))
