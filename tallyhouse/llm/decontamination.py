"""Detect benchmark contamination, including items whose numbers, names or units were changed.

Texts are normalized into templates that replace those tokens with typed placeholders. Sliding
windows (n-grams) of the document and benchmark templates are then joined on their hashes. Within an
alignment, substitutions must be consistent: each benchmark value always maps to the same document
value, and distinct names map to distinct names. Verbatim windows are joined as well, because name
detection relies on capitalization and fails if the case was changed.

A size-capped Bloom filter discards nearly all windows from clean documents before the join.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import (
    Words,
    chunks,
    hash_strings,
    mix64,
    prose,
    window_hashes,
)
from tallyhouse.operators.skew import broadcast_or_skew_join
from tallyhouse.workspace import ScratchSpace, materialize

_LITERAL, _NUMBER, _UNIT, _NAME = range(4)

# Spelled-out numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, currency, etc. Each also matches with a plural "s".
_UNITS = """
    mm cm km meter metre centimeter centimetre kilometer kilometre inch inches foot feet yard mile
    mg kg gram kilogram ton tonne oz ounce lb pound ml liter litre cup pint gallon
    second minute hour day week month year cent dollar euro yen rupee percent degree mph watt volt
""".split()
# Stop words that often start a sentence and are not treated as names when capitalized.
_COMMON_WORDS = """
    a after an and as at before but by each find for from he her his how i if in is it of on she so
    that the their then there they this to we what when where which while who why with you
""".split()

_FILTER_BITS_PER_WINDOW = 512
_MAX_FILTER_BITS = 2**27
_PROBE_SHIFTS = (0, 32)

_WINDOW_SCHEMA = """
    id bigint, words bigint, window bigint, at bigint, verbatim boolean,
    kinds array<bigint>, values array<bigint>
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_item_words: int = 5,
    min_matched_words: int = 13,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return one row per ``(doc_id, item_id)`` where the document leaks the benchmark item.

    A leak requires consistent matches of ``window_size`` words that together cover at least
    ``min_matched_words`` words or a ``min_coverage`` fraction of the item. Items shorter than the
    window must match in full, and items with fewer than ``min_item_words`` words are skipped. Case,
    whitespace and punctuation are ignored.

    Each row also includes ``matched_words`` (the number of item words matched), ``share`` (their
    fraction of the item), ``first_word`` (the zero-based position of the first match in the
    document) and ``reparameterised`` (whether the template matches more than the verbatim text).

    Null and blank texts on either side never match. Rows with the same ID, including a null ID, are
    grouped together. If either input is empty, the result is empty.
    """
    with ScratchSpace() as scratch:
        item_windows = _build_hashed_windows(
            benchmark, "item_id", range(min_item_words, window_size + 1)
        )
        width = F.size("values")
        literal_count = F.size(F.filter("kinds", lambda kind: kind == _LITERAL))
        is_distinctive = F.col("verbatim") | (2 * literal_count >= width)
        item_windows = item_windows.filter(
            (width == F.least("words", F.lit(window_size))) & is_distinctive
        )
        item_windows = scratch.store(item_windows, "item-windows")

        n_windows, widths = item_windows.agg(F.count("*"), F.collect_set(width)).first()
        candidates = _build_hashed_windows(
            docs, "doc_id", sorted(widths), _build_bloom_filter(item_windows, n_windows)
        )
        candidates = scratch.store(
            candidates.select("id", "window", "at", "values"), "hits"
        )
        index = item_windows.select(
            "window", F.struct(*item_windows.drop("window").columns).alias("item")
        )
        matches = _aggregate_consistent_matches(
            broadcast_or_skew_join(candidates, index, ["window"], ["id"])
        )
        is_leak = (F.col("matched_words") >= min_matched_words) | (
            F.col("share") >= min_coverage
        )
        return materialize(matches.filter(is_leak), "leaks")


def _normalize_tokens(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Tokenize the texts and return the words, their token kinds and case-insensitive hashes."""
    words = Words(texts, prose, lower=False)
    encoded = words.array().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.large_string())
    lowercased = pc.utf8_lower(vocab)

    def is_in(word_list: Sequence[str]) -> pa.Array:
        return pc.is_in(lowercased, pa.array(word_list, lowercased.type))

    starts_with_digit = pc.and_(
        pc.greater_equal(lowercased, "0"), pc.less(lowercased, ":")
    )
    masks = {
        _NUMBER: pc.or_(starts_with_digit, is_in(_NUMBER_WORDS)),
        _UNIT: is_in([*_UNITS, *(f"{unit}s" for unit in _UNITS)]),
        _NAME: pc.and_not(pc.not_equal(lowercased, vocab), is_in(_COMMON_WORDS)),
    }
    kinds = np.select(
        [mask.to_numpy(False) for mask in masks.values()], list(masks), _LITERAL
    )
    token_ids = encoded.indices.to_numpy().astype(np.intp)
    return words, kinds[token_ids], hash_strings(lowercased)[token_ids]


def _build_hashed_windows(
    df: DataFrame,
    id_column: str,
    widths: Sequence[int],
    bloom: np.ndarray | None = None,
) -> DataFrame:
    """Return each text's hashed verbatim and template windows, with token kinds and hashes."""

    def get_candidate_indices(hashes: np.ndarray) -> np.ndarray:
        if bloom is None:
            return np.arange(len(hashes))
        first_probe_hits = np.flatnonzero(
            _is_bit_set(bloom, hashes >> _PROBE_SHIFTS[0])
        )
        return first_probe_hits[
            _is_bit_set(bloom, hashes[first_probe_hits] >> _PROBE_SHIFTS[1])
        ]

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        placeholders = mix64(np.arange(4, dtype=np.uint64))
        for chunk in chunks(batches):
            words, kinds, values = _normalize_tokens(chunk["text"])
            views = {
                True: ~values,
                False: np.where(kinds == _LITERAL, values, placeholders[kinds]),
            }
            for verbatim, tokens in views.items():
                for width in widths:
                    hashes = window_hashes(tokens, width)
                    starts = get_candidate_indices(hashes)
                    starts = starts[
                        words.text_of(starts) == words.text_of(starts + width - 1)
                    ]
                    text_idx = words.text_of(starts)
                    token_idx = (starts[:, None] + np.arange(width)).ravel()
                    offsets = np.arange(0, len(token_idx) + 1, width, dtype=np.int32)
                    window_values = values[token_idx].view(np.int64)
                    yield pa.record_batch(
                        {
                            "id": chunk["id"].take(text_idx),
                            "words": words.counts[text_idx],
                            "window": hashes[starts].view(np.int64),
                            "at": starts - words.bounds[text_idx],
                            "verbatim": np.full(len(starts), verbatim),
                            "kinds": pa.ListArray.from_arrays(
                                offsets, kinds[token_idx]
                            ),
                            "values": pa.ListArray.from_arrays(offsets, window_values),
                        }
                    )

    columns = F.col(id_column).cast("bigint").alias("id"), F.make_valid_utf8(
        "text"
    ).alias("text")
    return df.select(*columns).mapInArrow(extract_windows, _WINDOW_SCHEMA)


def _build_bloom_filter(item_windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a Bloom filter of the benchmark window hashes and return it as a byte array.

    The false positive rate increases once the filter reaches its size cap.
    """
    n_bits = min(
        1 << (_FILTER_BITS_PER_WINDOW * max(n_windows, 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = [
        F.shiftrightunsigned("window", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    nonzero_cells = (
        item_windows.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset.view(np.uint8)


def _is_bit_set(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    byte_idx = (hashes >> 3).view(np.int64) & (len(bloom) - 1)
    return (bloom[byte_idx] >> (hashes.astype(np.uint8) & 7) & 1).view(bool)


def _aggregate_consistent_matches(joined_df: DataFrame) -> DataFrame:
    """Aggregate window alignments with consistent substitutions per document and benchmark item.

    The size of every collected set is bounded by the length of a single item.
    """

    def collect_union(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    def count_distinct(slots: Column, *fields: str) -> Column:
        keys = F.transform(
            slots, lambda slot: F.xxhash64(*(slot[name] for name in fields))
        )
        return F.size(collect_union(keys))

    aligned_tokens = F.arrays_zip(
        F.col("item.kinds").alias("kind"),
        F.col("item.values").alias("old"),
        F.col("values").alias("new"),
    )
    slots = F.col("slots")
    names = F.filter(slots, lambda slot: slot["kind"] == _NAME)
    has_consistent_mapping = count_distinct(slots, "old", "new") == count_distinct(
        slots, "old"
    )
    has_distinct_names = count_distinct(names, "old", "new") == count_distinct(
        names, "new"
    )
    matched_count = F.size(collect_union(F.col("covered"))).cast("bigint")
    verbatim_count = F.size(collect_union(F.when(F.col("verbatim"), F.col("covered"))))
    return (
        joined_df.select(
            F.col("id").alias("doc_id"),
            F.col("item.id").alias("item_id"),
            "item.words",
            "item.verbatim",
            (F.col("at") - F.col("item.at")).alias("shift"),
            "at",
            F.sequence("item.at", F.col("item.at") + F.size("values") - 1).alias(
                "covered"
            ),
            F.filter(aligned_tokens, lambda slot: slot["kind"] != _LITERAL).alias(
                "slots"
            ),
        )
        .groupBy("doc_id", "item_id", "words", "verbatim", "shift")
        .agg(
            collect_union(F.col("covered")).alias("covered"),
            F.min("at").alias("at"),
            (has_consistent_mapping & has_distinct_names).alias("consistent"),
        )
        .filter("consistent")
        .groupBy("doc_id", "item_id")
        .agg(
            matched_count.alias("matched_words"),
            (matched_count / F.max("words")).alias("share"),
            F.min("at").alias("first_word"),
            (matched_count > verbatim_count).alias("reparameterised"),
        )
    )
