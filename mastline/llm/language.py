"""Language identification with a linear softmax classifier over averaged embeddings of hashed subwords.

The model follows Joulin et al., "Bag of tricks for efficient text classification". It is trained with stochastic
gradient descent on a bounded sample, and its size is independent of the corpus size. A fifth of the sample is held out
to calibrate the probabilities and to estimate how many unseen subwords a text in a known language can have.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, lit, regexp_extract_all, size

from mastline.llm.arrays import lengths_to_offsets, concat_ranges, sum_runs
from mastline.llm.documents import uniform
from mastline.llm.texts import split_batches_by_bytes, split_terms
from mastline.sources.storage import write_and_reload

UNDETERMINED = "und"
_BUCKET_BITS = 18
_DIMENSIONS = 16
_MAX_SUBWORD_LENGTH = 4
_PASSAGE_PATTERN = r"(?s).{1,48}(?:\s|$)|.{48}"
_PASSAGES_PER_DOCUMENT = 12


@dataclass(frozen=True)
class LanguageIdModel:
    """A classifier with an `embeddings` column per bucket (zero if unseen) and an `output` column per language.

    Logits are scaled by `sharpness` times a power of the subword count, with the count capped at `longest`.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    longest: float = 1.0
    min_familiarity: float = 0.0

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's raw logits, subword count, and fraction of subwords seen in training."""
        terms, term_offsets = split_terms(texts)
        encoded = terms.dictionary_encode()
        buckets, offsets = _hash_subwords(encoded.dictionary)
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        counts = sum_runs(np.diff(offsets)[term_ids], term_offsets)

        def mean_per_text(bucket_values: np.ndarray) -> np.ndarray:
            term_sums = sum_runs(bucket_values[buckets], offsets, np.float32)
            return sum_runs(term_sums[term_ids], term_offsets, np.float64) / np.maximum(
                counts, 1
            )

        hidden = np.stack(
            [mean_per_text(dimension) for dimension in self.embeddings], axis=1
        )
        return (
            np.einsum("td,dl->tl", hidden, self.output),
            counts,
            mean_per_text(self.embeddings[0] != 0),
        )

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        return _softmax(
            logits
            * (self.sharpness * np.minimum(counts, self.longest) ** self.length_power)[
                :, None
            ]
        )


def train_language_model(
    labelled: DataFrame,
    max_documents: int = 4_000,
    max_steps: int = 60_000,
    seed: int = 0,
) -> LanguageIdModel:
    """Train a model on at most `max_documents` rows of `labelled` (`doc_id`, `text`, `lang`), stratified by language.

    Each document contributes up to twelve short, evenly spaced passages, so the sample is also bounded in bytes. Rows
    with a null language or no letters are ignored, and duplicates count once. If no rows remain, the model has no
    languages.
    """
    training, held_out = [], []
    for _, documents in itertools.groupby(
        _sample_documents(labelled, max_documents, seed),
        key=lambda document: document[0],
    ):
        for position, document in enumerate(documents, 1):
            (training if position % 5 else held_out).append(document)
    model = _train_sgd(
        [(lang, text) for lang, passages in training for text in passages],
        max_steps,
        seed,
    )
    examples = [
        (lang, text)
        for lang, passages in held_out
        for text in ("".join(passages), passages[len(passages) // 2])
    ]
    return _calibrate(model, examples) if examples else model


def predict_language(
    text: Column | str, model: LanguageIdModel, min_confidence: float = 0.6
) -> Column:
    """Return a struct of `lang_pred`, its calibrated probability `score`, and `rejected`, using only the full text.

    A text is rejected if its score is below `min_confidence` or too few of its subwords are known, as with a script
    unseen in training. It still gets its most likely language, with ties broken by name. Null texts and texts without
    letters are rejected as `und` with score 0. A model with no languages always predicts `und` and rejects only those.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        best_index = np.zeros(len(texts), np.int64)
        score = np.zeros(len(texts))
        rejected = ~has_letter
        if model.languages:
            logits, counts, known_fraction = model.evidence(texts)
            probabilities = model.probabilities(logits, counts)
            best_index = (logits.argmax(axis=1) + 1) * has_letter
            score = probabilities.max(axis=1) * has_letter
            rejected |= (score < min_confidence) | (
                known_fraction < model.min_familiarity
            )
        labels = pa.array([UNDETERMINED, *model.languages]).take(best_index)
        return pa.StructArray.from_arrays(
            [labels, score, rejected], ["lang_pred", "score", "rejected"]
        )

    def predict_all(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches_by_bytes(
            pa.record_batch({"text": texts}) for texts in text_arrays
        ):
            yield predict_batch(batch["text"])

    return arrow_udf(predict_all, "lang_pred string, score double, rejected boolean")(
        text
    )


def drop_rejected(
    docs: DataFrame, model: LanguageIdModel, min_confidence: float = 0.6
) -> DataFrame:
    """Filter out rows whose `text` the model rejects, without a shuffle. Duplicates and all columns are preserved."""
    return docs.filter(~predict_language("text", model, min_confidence)["rejected"])


def _sample_documents(
    labelled: DataFrame, max_documents: int, seed: int
) -> list[tuple[str, tuple[str, ...]]]:
    """Return a deduplicated sample of (language, passages) pairs, ordered by language and then randomly."""
    docs = labelled.select("doc_id", "text", col("lang").cast("string")).dropna(
        subset="lang"
    )
    docs = docs.filter(col("text").rlike(r"\p{L}"))
    lang_counts = write_and_reload(docs.groupBy("lang").count(), "language-sizes")
    # `turn` approximates a row's random rank within its language, so the lowest values cover every language.
    docs = docs.join(lang_counts, "lang").withColumn(
        "turn", uniform(lit(seed), "doc_id", "text") * col("count")
    )
    docs = docs.filter(col("turn") < max_documents / max(1, lang_counts.count()))

    passages = regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)
    docs = docs.withColumn(
        "passages", F.filter(passages, lambda passage: passage.rlike(r"\p{L}"))
    )
    sampled_passages = F.filter(
        "passages",
        lambda _, i: i % ceil(size("passages") / _PASSAGES_PER_DOCUMENT) == 0,
    )
    sample = (
        docs.select("lang", "turn", sampled_passages.alias("spread"))
        .orderBy("turn", "lang")
        .limit(max_documents)
    )
    return list(
        dict.fromkeys(
            (lang, tuple(passages)) for lang, _, passages in sorted(sample.collect())
        )
    )


def _hash_subwords(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each term, wrapped in `<` and `>`. Return the buckets and per-term offsets."""
    delimited = (
        "<"
        + "><".join(terms.to_numpy(zero_copy_only=False))
        + ">" * _MAX_SUBWORD_LENGTH
    )
    code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(terms).to_numpy() + 2
    offsets = lengths_to_offsets(lengths)
    total = offsets[-1]

    buckets = np.empty((total, _MAX_SUBWORD_LENGTH), np.uint32)
    rolling_hash = np.zeros(total, np.uint32)
    for i in range(_MAX_SUBWORD_LENGTH):
        rolling_hash = (
            rolling_hash ^ rolling_hash >> 15 ^ code_points[i : i + total]
        ) * np.uint32(0x9E3779B1)
        buckets[:, i] = rolling_hash >> (32 - _BUCKET_BITS)
    max_lengths = np.minimum(
        np.repeat(offsets[1:], lengths) - np.arange(total), _MAX_SUBWORD_LENGTH
    )
    is_valid = np.arange(_MAX_SUBWORD_LENGTH) < max_lengths[:, None]
    is_valid[offsets[:-1], 0] = is_valid[offsets[1:] - 1, 0] = False
    return buckets[is_valid].astype(np.int64), lengths_to_offsets(
        sum_runs(max_lengths, offsets) - 2
    )


def _train_sgd(
    examples: list[tuple[str, str]], max_steps: int, seed: int
) -> LanguageIdModel:
    """Train with SGD, one example per step, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    languages, labels = np.unique([lang for lang, _ in examples], return_inverse=True)
    terms, term_offsets = split_terms(
        pa.array([text for _, text in examples], pa.string())
    )
    encoded = terms.dictionary_encode()
    buckets, offsets = _hash_subwords(encoded.dictionary)
    term_ids = encoded.indices.to_numpy()
    starts = offsets[term_ids]
    lengths = np.diff(offsets)[term_ids]
    nonempty_examples = np.flatnonzero(np.diff(term_offsets))

    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32)
    embeddings[buckets, 0] = np.finfo(np.float32).tiny
    output = rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, len(languages))).astype(
        np.float32
    )
    steps = min(max_steps, 200 * len(nonempty_examples))
    for step, example in enumerate(
        np.resize(rng.permutation(nonempty_examples), steps)
    ):
        term_slice = slice(term_offsets[example], term_offsets[example + 1])
        features = buckets[concat_ranges(starts[term_slice], lengths[term_slice])]
        vectors = embeddings[features]
        hidden = vectors.mean(axis=0)
        error = _softmax(hidden @ output)
        error[labels[example]] -= 1
        error *= 1 - step / steps
        embeddings[features] = vectors - 2 * (output @ error)
        output -= 0.002 * np.outer(hidden, error)
    return LanguageIdModel(
        languages.tolist(), np.ascontiguousarray(embeddings.T), output
    )


def _calibrate(
    model: LanguageIdModel, examples: list[tuple[str, str]]
) -> LanguageIdModel:
    """Pick the logit scaling that minimises log loss. Platt's label smoothing avoids overconfidence on few examples."""
    logits, counts, known_fraction = model.evidence(
        pa.array([text for _, text in examples])
    )
    one_hot = np.equal.outer([lang for lang, _ in examples], model.languages)
    targets = (len(examples) * one_hot + 1 / len(model.languages)) / (len(examples) + 1)
    model = replace(
        model,
        longest=float(counts.max()),
        min_familiarity=float(np.quantile(known_fraction, 0.01)) / 2,
    )
    candidates = (
        replace(model, sharpness=scale, length_power=power)
        for power in (0.0, 0.25, 0.5)
        for scale in np.geomspace(0.01, 10, 46)
    )
    return min(
        candidates,
        key=lambda candidate: -(
            targets * np.log(candidate.probabilities(logits, counts) + 1e-12)
        ).sum(),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
