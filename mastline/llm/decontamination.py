"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Overlapping windows covering each text are projected into a latent space and compared with item passages by cosine
similarity. Unrelated words in a window can mask an item, especially a short one, so an exact index of the items'
rarest terms and answers supplies all other possible locations. Both methods only generate candidates. A candidate is
confirmed if the longest common subsequence (LCS) of terms around it covers enough of the item, with a lower threshold
when the answer is also present, or if it contains a long excerpt of the item. Terms are lowercased alphanumeric runs,
so matching ignores case, punctuation and line breaks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    min_by,
    octet_length,
    struct,
)

from mastline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    sum_runs,
    sorted_distinct,
)
from mastline.llm.dealing import with_shuffled_offset
from mastline.llm.documents import KEY_TYPE, document_key, pack_documents
from mastline.llm.latent_space import (
    PASSAGE_TERMS,
    LatentSpace,
    fit_latent_space,
    hash_terms,
    passages,
)
from mastline.llm.term_index import TermIndex
from mastline.llm.texts import split_batches_by_bytes
from mastline.operators.relational import union_all
from mastline.sources.storage import write_and_reload

_MATCH_SCHEMA = "cosine double, lcs_ratio double, answer_found boolean, first_term bigint, end_term bigint"
_STRIDE = PASSAGE_TERMS // 2
_WINDOWS_PER_CHUNK = 512
_PASSAGES_PER_CHUNK = 4096
_SUFFIX_TERMS = 4


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for candidate generation and match verification.

    A window is a candidate for a passage if their cosine similarity is at least `min_cosine` and its projection onto
    the passage vector is at least `min_share` of that vector's norm. Any location with enough of an item's terms, or
    with its answer, is also a candidate regardless of similarity. The LCS must fit within twice the item's length and
    cover `min_ratio` of the item, or `min_ratio_with_answer` if the answer is present. Items shorter than `min_terms`
    never match, because their matches are indistinguishable from chance.

    An excerpt matches regardless of how much of the item it covers. It is either `min_excerpt` consecutive terms, or
    an equally long subsequence of an item segment found within twice the segment's length. Segments are one third
    longer than `min_excerpt`.
    """

    min_cosine: float = 0.4
    min_share: float = 0.35
    min_ratio: float = 0.7
    min_ratio_with_answer: float = 0.5
    min_terms: int = 5
    min_excerpt: int = 24


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    answer: str | None = None,
    rank: int = 128,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Return one row per `benchmark` item (`item_id`, `text`) found in each row of `docs` (`doc_id`, `text`).

    Each row has the document `key`, `item_id`, the candidate's `cosine`, `lcs_ratio`, `answer_found`, and the range of
    document terms compared, from `first_term` to `end_term`. If the match did not come from a window, `cosine` is
    computed between the item and that range. For an excerpt, `lcs_ratio` is relative to the whole item.

    `answer` names the benchmark's answer column; items without an answer fall back to their last four terms. Items
    are sent to tasks in blocks of `block_bytes`, with one corpus scan per block. Corpus text is never shuffled.
    """
    answer_col = col(answer) if answer else lit(None)
    items = benchmark.select(
        col("item_id").cast("bigint"), "text", answer_col.cast("string").alias("answer")
    )
    items = items.dropna(subset="text").distinct().withColumn("all", lit(0))
    item_bytes = octet_length(concat_ws(" ", "text", "answer")) + 8
    items = with_shuffled_offset(
        items, "before", "all", ["item_id", "text", "answer"], 0, item_bytes
    )
    items = write_and_reload(
        items.withColumn("block", expr(f"before div {block_bytes}")), "benchmark-items"
    )
    space = fit_latent_space(docs, items, rank)

    def find_block_matches(block: int) -> DataFrame:
        block_items = (
            items.filter(col("block") == block)
            .select("item_id", "text", "answer")
            .toArrow()
            .combine_chunks()
        )

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matcher = _BenchmarkMatcher(block_items, space, thresholds)
            return (
                matches
                for batch in split_batches_by_bytes(batches)
                for matches in matcher.matches(batch)
            )

        texts = docs.select(document_key(), "text")
        return write_and_reload(
            texts.mapInArrow(
                match_batches, f"key {KEY_TYPE}, item_id bigint, {_MATCH_SCHEMA}"
            ),
            "benchmark-matches",
        )

    return union_all(
        map(find_block_matches, range((items.agg(F.max("block")).first()[0] or 0) + 1))
    )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the best match, if any, for each row of `docs`.

    The best match has the highest LCS ratio, with ties broken by lowest item id. Null and empty texts are never
    flagged, and an empty benchmark flags nothing. Null ids and duplicate rows are kept; other columns are dropped.
    """
    sort_key = struct(-col("lcs_ratio"), "item_id", "first_term")
    best_matches = matches.groupBy("key").agg(
        min_by(struct(*matches.drop("key").columns), sort_key).alias("best")
    )
    joined = docs.select(document_key()).join(
        write_and_reload(best_matches, "best-matches"), "key", "left"
    )
    return joined.select(
        "key.doc_id", col("best").isNotNull().alias("contaminated"), "best.*"
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of `docs` with no entry in `matches`, preserving duplicates and all columns."""
    return (
        pack_documents(docs)
        .join(matches.select("key"), "key", "left_anti")
        .select("row.*")
    )


def longest_common_subsequence(item: Sequence, text: Sequence) -> int:
    """Return the LCS length, storing one dynamic programming row as a bit vector (Crochemore et al.)."""
    term_masks = {}
    for position, term in enumerate(item):
        term_masks[term] = term_masks.get(term, 0) | 1 << position
    full_mask = unmatched = (1 << len(item)) - 1
    for term_mask in filter(None, map(term_masks.get, text)):
        matched = unmatched & term_mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(item) - unmatched.bit_count()


def _iter_improving_lcs_matches(
    item: list[int], text: list[int], min_length: int
) -> Iterator[tuple[int, int]]:
    """Yield (LCS length, span start) for successively longer matches of at least `min_length` terms.

    Each span is twice the item's length. The LCS over a range of spans is an upper bound for each of them, so a range
    of starts is bisected only while it could still improve the result (branch and bound).
    """
    span = 2 * len(item)
    stack = [(0, max(0, len(text) - span))]
    while stack:
        low, high = stack.pop()
        length = longest_common_subsequence(item, text[low : high + span])
        if length < min_length:
            continue
        if low == high:
            yield length, low
            min_length = length + 1
        else:
            middle = (low + high) // 2
            stack += [(middle + 1, high), (low, middle)]


def _min_required_terms(lengths: np.ndarray, ratio: float) -> np.ndarray:
    """Return the term count covering `ratio` of each length, without letting floating-point error add a term."""
    return np.ceil(ratio * lengths - 1e-9).astype(np.int64).clip(1)


def _split_into_passages(
    offsets: np.ndarray, items: np.ndarray, overlap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items into overlapping segments and return each segment's item, start and length.

    Every run of `overlap` terms is fully contained in at least one segment.
    """
    stride = max(1, overlap // 3)
    lengths = np.diff(offsets)[items]
    sizes = np.minimum(lengths, overlap + stride)
    counts = 1 - (sizes - lengths) // stride
    item_indices = offsets_to_run_ids(lengths_to_offsets(counts))
    starts = np.minimum(
        stride * concat_ranges(np.zeros_like(counts), counts),
        (lengths - sizes)[item_indices],
    )
    return (
        items[item_indices],
        offsets[items[item_indices]] + starts,
        sizes[item_indices],
    )


def _hash_ngrams(terms: np.ndarray) -> np.ndarray:
    """Return the hash of each n-gram of `_SUFFIX_TERMS` terms, indexed by start position."""
    hashes = terms[: max(0, len(terms) - _SUFFIX_TERMS + 1)].copy()
    for step in range(1, _SUFFIX_TERMS):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += terms[step : step + len(hashes)]
    return hashes


class _BenchmarkMatcher:
    """Indexes one block of benchmark items and matches it against batches of documents."""

    def __init__(
        self, items: pa.Table, space: LatentSpace, thresholds: MatchThresholds
    ):
        self.space, self.thresholds = space, thresholds
        self.item_ids = items["item_id"].combine_chunks()
        self.terms, self.offsets = hash_terms(items["text"].combine_chunks())
        self.answers, self.answer_offsets = hash_terms(items["answer"].combine_chunks())
        self.passage_offsets, self.passage_items = passages(self.offsets)

        rows = space.rows_of(self.terms)
        vectors = np.stack(
            [sum_runs(axis[rows], self.passage_offsets) for axis in space.vectors.T],
            axis=1,
        )
        norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        has_min_terms = (
            np.diff(self.offsets)[self.passage_items] >= thresholds.min_terms
        )
        self.directions = vectors / norms[:, None] * has_min_terms[:, None]
        self.min_reach = thresholds.min_share * norms

        self.lengths = np.diff(self.offsets)
        self.needed = _min_required_terms(self.lengths, thresholds.min_ratio)
        self.needed_with_answer = np.minimum(
            self.needed,
            _min_required_terms(self.lengths, thresholds.min_ratio_with_answer),
        )
        self.sought = np.flatnonzero(self.lengths >= thresholds.min_terms)

        # An answer shorter than one n-gram could occur anywhere, so index its item at the lower ratio instead.
        ngrams = [_hash_ngrams(self._answer(item))[:1] for item in self.sought]
        counts = np.fromiter(map(len, ngrams), np.int64)
        ngrams = np.concatenate([np.zeros(0, np.uint64), *ngrams])
        ones = np.ones_like(counts)
        self.by_answer = TermIndex(
            ngrams, lengths_to_offsets(counts), ones, ones, np.zeros(len(ngrams))
        )
        required_counts = np.where(
            counts, self.needed[self.sought], self.needed_with_answer[self.sought]
        )
        self.by_terms = self._index(
            self.offsets[self.sought], self.lengths[self.sought], required_counts
        )

        long_items = self.sought[self.needed[self.sought] > thresholds.min_excerpt]
        self.piece_items, self.piece_starts, self.piece_lengths = _split_into_passages(
            self.offsets, long_items, thresholds.min_excerpt
        )
        required_counts = np.full(len(self.piece_items), thresholds.min_excerpt)
        self.by_piece = self._index(
            self.piece_starts, self.piece_lengths, required_counts
        )

    def matches(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        terms, offsets = hash_terms(batch["text"])
        best_matches, seen = {}, set()
        for document, item, start, end, cosine, has_excerpt in self._regions(
            terms, offsets
        ):
            best_ratio = best_matches.get((document, item), {}).get("lcs_ratio", 0)
            if best_ratio == 1 or (document, item, start, end, has_excerpt) in seen:
                continue
            seen.add((document, item, start, end, has_excerpt))
            text = terms[offsets[document] : offsets[document + 1]]
            result = self._confirmed(item, text[start:end].tolist(), start, has_excerpt)
            if result and result["lcs_ratio"] > best_ratio:
                if cosine is None:
                    cosine = self._cosine(
                        self._terms(item),
                        text[result["first_term"] : result["end_term"]],
                    )
                best_matches[document, item] = {
                    "cosine": min(float(cosine), 1.0),
                    **result,
                }
        if best_matches:
            documents, items = map(list, zip(*best_matches))
            result = pa.RecordBatch.from_pylist(list(best_matches.values())).add_column(
                0, "item_id", self.item_ids.take(items)
            )
            yield result.add_column(0, "key", batch["key"].take(documents))

    def _terms(self, item: int) -> np.ndarray:
        return self.terms[self.offsets[item] : self.offsets[item + 1]]

    def _answer(self, item: int) -> np.ndarray:
        answer = self.answers[self.answer_offsets[item] : self.answer_offsets[item + 1]]
        return answer if len(answer) else self._terms(item)[-_SUFFIX_TERMS:]

    def _index(
        self, starts: np.ndarray, lengths: np.ndarray, required_counts: np.ndarray
    ) -> TermIndex:
        terms = self.terms[concat_ranges(starts, lengths)]
        return TermIndex(
            terms,
            lengths_to_offsets(lengths),
            required_counts,
            2 * lengths,
            self.space.rarity_of(terms),
        )

    def _cosine(self, item: np.ndarray, text: np.ndarray) -> float:
        item_vector, text_vector = (
            self.space.vectors[self.space.rows_of(terms)].sum(axis=0)
            for terms in (item, text)
        )
        return (
            item_vector
            @ text_vector
            / max(np.linalg.norm(item_vector) * np.linalg.norm(text_vector), 1e-9)
        )

    def _regions(self, terms: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield candidate regions as (document, item, start, end, cosine, has_excerpt).

        The cosine is None unless the region came from a window. A document with no index hit for an item cannot
        contain it, so its windows are skipped for that item.
        """
        index_hits = set()
        for index, keys in (
            (self.by_terms, terms),
            (self.by_answer, _hash_ngrams(terms)),
        ):
            for document, pattern, position in index.candidates(keys, offsets):
                item = int(self.sought[pattern])
                index_hits.add((document, item, *self._around(item, position)))
        excerpts = set(self._excerpts(terms, offsets))
        candidate_pairs = np.array(
            [document << 32 | item for document, item, _, _ in index_hits | excerpts],
            np.int64,
        )
        for document, window_start, passage, cosine in self._candidates(
            terms, offsets, sorted_distinct(candidate_pairs)
        ):
            item = int(self.passage_items[passage])
            yield document, item, *self._region(
                item, passage, window_start - offsets[document]
            ), cosine, False
        for region in sorted(index_hits | excerpts):
            yield *region, None, region in excerpts

    def _excerpts(self, terms: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield two (document, item, start, end) regions per excerpt, at least one of which fully contains it."""
        seen = set()
        for document, segment, position in self.by_piece.candidates(terms, offsets):
            item = int(self.piece_items[segment])
            length = int(self.piece_lengths[segment])
            position = position // length * length
            if (document, segment, position) in seen:
                continue
            seen.add((document, segment, position))
            context = terms[offsets[document] : offsets[document + 1]][
                max(0, position - 2 * length) : position + 3 * length
            ]
            segment_terms = self.terms[self.piece_starts[segment] :][:length].tolist()
            if any(
                _iter_improving_lcs_matches(
                    segment_terms, context.tolist(), self.thresholds.min_excerpt
                )
            ):
                yield document, item, *self._around(item, position)
                yield document, item, *self._around(item, position + length - 1)

    def _candidates(
        self, terms: np.ndarray, offsets: np.ndarray, candidate_pairs: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (document, window start, passage, cosine) for each window that is similar to a passage.

        Each window is the sum of two consecutive half passages, so every term is projected only once.
        `candidate_pairs` holds the (document, item) pairs that can match, packed into integers in ascending order.
        """
        window_offsets, documents = passages(offsets, _STRIDE)
        rows = np.zeros((len(documents) + 1, _STRIDE), np.int64)
        rows[:-1][np.arange(_STRIDE) < np.diff(window_offsets)[:, None]] = (
            self.space.rows_of(terms)
        )
        has_next_half = np.append(documents[1:] == documents[:-1], False)

        for first_window in range(0, len(documents), _WINDOWS_PER_CHUNK):
            chunk = rows[first_window : first_window + _WINDOWS_PER_CHUNK + 1].T
            sums = self.space.vectors.take(chunk[0], axis=0)
            for column in chunk[1:]:
                sums += self.space.vectors.take(column, axis=0)
            windows = (
                sums[:-1]
                + sums[1:]
                * has_next_half[first_window : first_window + len(sums) - 1, None]
            )
            norms = np.sqrt(np.einsum("wd,wd->w", windows, windows))
            for first_passage in range(0, len(self.directions), _PASSAGES_PER_CHUNK):
                projections = (
                    windows
                    @ self.directions[
                        first_passage : first_passage + _PASSAGES_PER_CHUNK
                    ].T
                )
                hit_indices = np.flatnonzero(
                    projections
                    >= self.min_reach[
                        first_passage : first_passage + _PASSAGES_PER_CHUNK
                    ]
                )
                window, passage = np.divmod(hit_indices, projections.shape[1])
                cosine = projections[window, passage] / norms[window]
                is_similar = cosine >= self.thresholds.min_cosine
                window = first_window + window[is_similar]
                passage = first_passage + passage[is_similar]
                cosine = cosine[is_similar]
                pairs = documents[window] << 32 | self.passage_items[passage]
                is_candidate = candidate_pairs.searchsorted(
                    pairs
                ) < candidate_pairs.searchsorted(pairs, side="right")
                yield from zip(
                    documents[window[is_candidate]].tolist(),
                    window_offsets[window[is_candidate]],
                    passage[is_candidate],
                    cosine[is_candidate],
                )

    def _region(self, item: int, passage: int, window_start: int) -> tuple[int, int]:
        """Return the term range that would contain the item, even at twice its length, given a passage's window.

        The position is rounded down so that the many candidates for one occurrence map to a few regions.
        """
        length = int(self.offsets[item + 1] - self.offsets[item])
        position = (
            int(window_start - (self.passage_offsets[passage] - self.offsets[item]))
            // length
            * length
        )
        return (
            max(0, position - length - PASSAGE_TERMS),
            position + 3 * length + 2 * PASSAGE_TERMS,
        )

    def _around(self, item: int, position: int) -> tuple[int, int]:
        """Return the term range around `position`, rounded as in `_region`.

        It covers any match span and answer that overlap the position or are up to one passage apart.
        """
        length = int(self.lengths[item])
        position = position // length * length
        margin = 2 * length + PASSAGE_TERMS + len(self._answer(item))
        return max(0, position - margin), position + length + margin

    def _confirmed(
        self, item: int, region: list[int], region_start: int, has_excerpt: bool
    ) -> dict | None:
        """Return the region's best match spanning at most twice the item's length, or None if below the threshold."""
        terms = self._terms(item).tolist()
        answer = self._answer(item).tolist()
        answer_starts = (i for i, term in enumerate(region) if term == answer[0])
        answer_found = any(region[i : i + len(answer)] == answer for i in answer_starts)
        min_length = int(
            (self.needed_with_answer if answer_found else self.needed)[item]
        )
        if has_excerpt:
            min_length = min(min_length, self.thresholds.min_excerpt)
        if not (
            best_match := max(
                _iter_improving_lcs_matches(terms, region, min_length), default=None
            )
        ):
            return None
        length, start = best_match
        first_term = region_start + start
        end_term = region_start + min(start + 2 * len(terms), len(region))
        return {
            "lcs_ratio": length / len(terms),
            "answer_found": answer_found,
            "first_term": first_term,
            "end_term": end_term,
        }
