"""Tag people, locations, organizations and other entities in table cells and free text.

The model is a linear-chain conditional random field (Lafferty et al., 2001) with BIO tagging. Each
text is decoded as a whole, so the tokens of a name share one label, and a trailing "Ltd" can turn
an apparent person name into an organization.

Spark aggregates the exact full-batch gradient once per step. Feature hashing into a fixed number
of slots bounds the model size, and fixed-point sums make the model independent of row order and
partitioning. Inference requires no shuffle.
"""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from string import ascii_letters, ascii_lowercase
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from understudy.learning.annotations import ENTITY_LABELS, PERSON, annotated_entities
from understudy.learning.chains import SequenceBatch
from understudy.learning.descent import minimize
from understudy.learning.tokens import FEATURES, Tokens, Vocabulary, build_name_flags
from understudy.sources.files import Files
from understudy.sources.lexicon import FAMILY, GIVEN, Lexicon
from understudy.sources.workspace import Scratch

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# BIO encoding: tag 0 is O (outside); label n uses 2n + 1 for B (begin) and 2n + 2 for I (inside).
N_TAGS = 2 * len(ENTITY_LABELS) + 1

_FEATURES = (
    *FEATURES,
    *([("listed", offset), ("case", offset)] for offset in range(-2, 3)),
    [("listed", -1), ("case", -1), ("listed", 0), ("case", 0)],
    [("listed", 0), ("case", 0), ("listed", 1), ("case", 1)],
    [("word", -2), ("word", -1), ("case", 0)],
)
_HASH_BITS = 18
_HASH_MULTIPLIER = np.uint32(2654435761)
# A feature that occurs only once would just overfit its example.
_MIN_OCCURRENCES = 2
_AUGMENTATION_INTERVAL = 3

_FIXED_POINT_SCALE = 1 << 20
# Maximum token count whose residuals sum exactly as floats, even if all features hash to one slot.
_MOST_TOKENS_IN_FLOATS = 2**52 // (_FIXED_POINT_SCALE * len(_FEATURES))
_WEIGHT_SCALE = 1000
_IMPOSSIBLE_SCORE = -(10**12)
_MIN_TOKENS_PER_TASK = 10_000
_BATCH_CHARS = 250_000
_BATCH_TOKENS = 16_000

# Each example stores one tag byte per token and one slot int per token and feature. Binary packing
# lets every pass load them into NumPy without per-element conversion.
_TOKENS_SCHEMA = "slots binary, tags binary"
_SLOT_DTYPE = np.dtype("<i4")
_TAG_COLUMNS = [f"tag_{tag}" for tag in range(N_TAGS)]
_LOSS_ROW = -1

Entity = tuple[int, int, str]


@dataclass(frozen=True, eq=False)
class EntityTagger:
    """A trained CRF tagger. Weights are integers scaled by 1000, with one column per tag.

    Attributes:
        listed: lexicon flags for each word, as returned by ``tokens.build_name_flags``.
        slots: the sorted hash slots that have weights.
        weights: one row per slot, then one transition row per previous tag, and a final row for
            the start of a sequence.
    """

    listed: Mapping[str, int]
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        lexicon: Lexicon | None = None,
        l2_penalty: float = 0.5,
        max_passes: int = 15,
    ) -> "EntityTagger":
        """Train one model on cells and free text. Later annotations override overlapping ones.

        Args:
            examples: rows with ``body`` and ``entities`` columns, as described in ``annotations``.
            lexicon: supplies given and family names as additional features.
            l2_penalty: regularization strength, multiplied by half the sum of squared weights.
                Keeps the model from fitting incorrect annotations.
            max_passes: maximum passes over the examples. Training stops early once the loss stops
                improving.
        """
        listed = (
            build_name_flags(lexicon.words(GIVEN), lexicon.words(FAMILY))
            if lexicon
            else {}
        )
        annotated_df = examples.selectExpr("body", f"{annotated_entities()} AS marked")
        annotated_df = annotated_df.repartition(
            examples.sparkSession.sparkContext.defaultParallelism
        )
        with Scratch(examples.sparkSession) as scratch:
            encoded_df = annotated_df.mapInArrow(
                partial(_encode_examples, listed), _TOKENS_SCHEMA
            )
            staged_df, n_tokens = scratch.stage_measured(
                encoded_df, "sum(length(tags))"
            )
            if not n_tokens:
                raise ValueError("there are no examples to learn from")
            slots, counts = _find_frequent_slots(staged_df)
            # Each task emits a full gradient on every pass, so avoid small partitions.
            coalesced_df = staged_df.coalesce(n_tokens // _MIN_TOKENS_PER_TASK + 1)

            def regularized_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
                loss, gradient = loss_and_gradient(coalesced_df, slots, weights)
                return (
                    loss + l2_penalty * (weights**2).sum() / 2,
                    gradient + l2_penalty * weights,
                )

            frequencies = np.append(counts, [n_tokens / N_TAGS] * (N_TAGS + 1))
            curvatures = np.repeat(
                2 * np.sqrt(frequencies * n_tokens)[:, None], N_TAGS, axis=1
            )
            weights = minimize(regularized_objective, curvatures, max_passes)
        return cls(listed, slots, np.round(weights * _WEIGHT_SCALE).astype(np.int32))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EntityTagger":
        """Load a model written by ``save``."""
        payload = Files(spark).read_json(path)
        slots, weights = (
            np.array(payload[name], np.int32) for name in ("slots", "weights")
        )
        return cls(payload["listed"], slots, weights.reshape(-1, N_TAGS))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON. The file includes the lexicon but no training text."""
        params = {
            "slots": self.slots.tolist(),
            "weights": self.weights.ravel().tolist(),
        }
        Files(spark).write_json(path, {"listed": self.listed, **params})

    @property
    def recognizer(self) -> Callable[[Sequence[str]], list[list[Entity]]]:
        """A function returning ordered, non-overlapping (start, end, label) spans for each text."""
        return self.loader()

    @property
    def loader(self) -> Callable[[], Callable]:
        """A ``recognizer`` factory. Send this to tasks, as it is smaller than the recognizer."""
        return partial(_build_recognizer, self.listed, self.slots, self.weights)


def loss_and_gradient(
    texts: DataFrame, slots: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the total negative log-likelihood of ``tags`` and its gradient in one Spark job."""
    schema = ", ".join(f"{name} long" for name in ["row", *_TAG_COLUMNS])
    partial_sums = texts.mapInArrow(
        partial(_compute_partial_gradient, slots, weights), schema
    )
    rows, *columns = map(
        np.asarray, partial_sums.groupBy("row").sum(*_TAG_COLUMNS).toArrow()
    )
    sums = np.zeros((len(weights) + 1, N_TAGS))
    sums[rows] = np.column_stack(columns) / _FIXED_POINT_SCALE
    return sums[_LOSS_ROW, 0], sums[:_LOSS_ROW]


def _build_recognizer(
    listed: Mapping[str, int], slots: np.ndarray, weights: np.ndarray
) -> Callable:
    extract_entities = partial(
        _entities, Vocabulary(listed), _to_dense_weights(slots, weights), weights
    )

    def recognize(texts: Sequence[str]) -> list[list[Entity]]:
        # Decoding takes one step per token of a batch's longest text, so batch texts by length.
        unique_texts = sorted(dict.fromkeys(texts), key=len)
        decoded = (
            spans
            for batch in _batch_texts(unique_texts)
            for spans in extract_entities(batch)
        )
        entities_by_text = dict(zip(unique_texts, decoded, strict=True))
        return [list(entities_by_text[text]) for text in texts]

    return recognize


def _entities(
    vocabulary: Vocabulary,
    by_slot: np.ndarray,
    weights: np.ndarray,
    texts: Sequence[str],
) -> list[list[Entity]]:
    tokens = Tokens(texts, vocabulary)
    scores = _scores(_slots(tokens), by_slot)
    scores[tokens.start == tokens.end, 1:] = _IMPOSSIBLE_SCORE
    tags = SequenceBatch(tokens.is_first).best_tags(scores, _transitions(weights))

    first_indices = np.flatnonzero(tags % 2 == 1)
    last_indices = np.flatnonzero(
        (tags > 0) & (tokens.beside(tags, 1) != tags + tags % 2)
    )
    span_columns = (
        tokens.text_no[first_indices],
        tokens.start[first_indices],
        tokens.end[last_indices],
        tags[first_indices] // 2,
    )
    entities = [[] for _ in texts]
    for text_index, start, end, label_index in zip(
        *(column.tolist() for column in span_columns), strict=True
    ):
        entities[text_index].append((start, end, ENTITY_LABELS[label_index]))
    return entities


def _encode_examples(
    listed: Mapping[str, int], batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Encode each example as per-token feature slots and gold tags."""
    vocabulary = Vocabulary(listed)
    for batch in batches:
        examples = zip(
            batch["body"].fill_null("").to_pylist(), batch["marked"].to_pylist()
        )
        examples = [
            variant
            for example in examples
            for variant in (example, *_augment_with_unseen_names(*example))
        ]
        annotations = (entities for _, entities in examples)
        for bodies in _batch_texts([body for body, _ in examples]):
            tokens = Tokens(bodies, vocabulary)
            offsets = np.searchsorted(
                tokens.text_no, np.arange(len(bodies) + 1)
            ).astype(np.int32)
            slots = np.ascontiguousarray(_slots(tokens).T, _SLOT_DTYPE)
            tags = _annotations_to_tags(tokens, offsets, annotations).astype(np.int8)
            yield pa.record_batch(
                {
                    "slots": _pack_token_arrays(slots, offsets),
                    "tags": _pack_token_arrays(tags, offsets),
                }
            )


def _pack_token_arrays(token_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [token_values[slice(*bounds)].tobytes() for bounds in pairwise(offsets)],
        pa.binary(),
    )


def _unpack_token_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield mini-batches of feature slots (as in ``_slots``), tags and sequence-start masks."""
    for batch in batches:
        # A pass takes one step per token of the longest example, so batch examples by length.
        lengths = np.asarray(pc.binary_length(batch["tags"]))
        order = np.argsort(lengths, kind="stable")
        batch_ids = np.cumsum(lengths[order]) // _BATCH_TOKENS
        for indices in (
            np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1)
            if len(batch)
            else ()
        ):
            mini_batch = batch.take(indices).to_pydict()
            slots = np.frombuffer(b"".join(mini_batch["slots"]), _SLOT_DTYPE).reshape(
                -1, len(_FEATURES)
            )
            tags = np.frombuffer(b"".join(mini_batch["tags"]), np.int8)
            text_indices = np.repeat(
                np.arange(len(mini_batch["tags"])), list(map(len, mini_batch["tags"]))
            )
            yield np.ascontiguousarray(slots.T, np.intp), tags, np.diff(
                text_indices, prepend=-1
            ) > 0


def _augment_with_unseen_names(body: str, entities: list[dict]) -> list[tuple]:
    """Return a copy with Caesar-shifted person names for a deterministic sample of examples.

    Most annotated names are in the lexicon, so the model would otherwise learn that all names are.
    """
    shift, remainder = divmod(crc32(body.encode()), _AUGMENTATION_INTERVAL)
    people = [entity for entity in entities if entity["label"] == PERSON]
    if remainder or not people:
        return []
    shifted_alphabet = (ascii_lowercase * 2)[1 + shift % 25 :][:26]
    chars = list(body)
    cipher = str.maketrans(ascii_letters, shifted_alphabet + shifted_alphabet.upper())
    for name_span in (
        slice(person["start_pos"], person["end_pos"]) for person in people
    ):
        chars[name_span] = body[name_span].translate(cipher)
    return [("".join(chars), entities)]


def _annotations_to_tags(
    tokens: Tokens, offsets: np.ndarray, marks: Iterator[list[dict]]
) -> np.ndarray:
    tags = np.zeros(len(tokens.start), np.int32)
    for text_start, text_end, entities in zip(
        offsets[:-1], offsets[1:], marks, strict=False
    ):
        for entity in entities:
            span_start = text_start + np.searchsorted(
                tokens.start[text_start:text_end], entity["start_pos"]
            )
            span_end = text_start + np.searchsorted(
                tokens.end[text_start:text_end], entity["end_pos"], "right"
            )
            if span_start < span_end:
                tags[span_start:span_end] = 2 * ENTITY_LABELS.index(entity["label"]) + 2
                tags[span_start] -= 1
    prev_tags = tokens.beside(tags, -1)
    is_orphan_inside_tag = (
        (tags > 0) & (tags % 2 == 0) & (prev_tags + prev_tags % 2 != tags)
    )
    return tags - is_orphan_inside_tag


def _find_frequent_slots(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    partial_counts = texts.mapInArrow(_count_slots, "slot long, count long")
    counts = partial_counts.groupBy("slot").agg(F.sum("count").alias("count"))
    frequent_slots = (
        counts.filter(F.col("count") >= _MIN_OCCURRENCES).toArrow().sort_by("slot")
    )
    return np.asarray(frequent_slots["slot"], np.int32), np.asarray(
        frequent_slots["count"]
    )


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _HASH_BITS, np.int64)
    for slots, _, _ in _unpack_token_batches(batches):
        np.add.at(counts, slots.ravel(), 1)
    used_slots = np.flatnonzero(counts)
    yield pa.record_batch({"slot": used_slots, "count": counts[used_slots]})


def _compute_partial_gradient(
    slots: np.ndarray, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial gradient, followed by a row with its partial loss."""
    by_slot = _to_dense_weights(slots, weights)
    transitions = _transitions(weights)
    sums = np.zeros((len(weights) + 1, N_TAGS), np.int64)
    accumulator = _SlotAccumulator(slots)
    for features, tags, is_first in _unpack_token_batches(batches):
        residuals, loss = _compute_residuals_and_loss(
            _scores(features, by_slot), transitions, tags, is_first
        )
        accumulator.add(features, residuals.sum(axis=1).T)
        sums[len(slots) : _LOSS_ROW] += residuals.sum(axis=0).astype(np.int64)
        sums[_LOSS_ROW, 0] += loss
    sums[: len(slots)] = accumulator.totals()
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        [nonzero_rows, *sums[nonzero_rows].T.copy()], ["row", *_TAG_COLUMNS]
    )


class _SlotAccumulator:
    """Accumulates integer sums per slot and tag, packing two tags into one complex number.

    Indexing a slot costs more than adding to it, so packing nearly halves the work.
    """

    def __init__(self, kept: np.ndarray):
        self._kept = kept
        self._earlier = 0
        self._n_tokens = 0
        self._recent = np.zeros(((N_TAGS + 1) // 2, 1 << _HASH_BITS), np.complex128)

    def add(self, features: np.ndarray, tag_values: np.ndarray) -> None:
        """Add each token's column of ``tag_values`` to the slots of all its features."""
        if self._n_tokens + tag_values.shape[1] > _MOST_TOKENS_IN_FLOATS:
            self._earlier, self._n_tokens = self.totals(), 0
            self._recent.fill(0)
        self._n_tokens += tag_values.shape[1]
        packed = tag_values[::2].astype(np.complex128)
        packed.imag[: N_TAGS // 2] = tag_values[1::2]
        for sums, values in zip(self._recent, packed, strict=True):
            for slots in features:
                np.add.at(sums, slots, values)

    def totals(self) -> np.ndarray:
        """Return the accumulated sums, with one row per retained slot."""
        buffered_sums = np.ascontiguousarray(self._recent[:, self._kept].T).view(
            np.float64
        )
        return self._earlier + buffered_sums[:, :N_TAGS].astype(np.int64)


def _compute_residuals_and_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return per-token tag-pair residuals (expected - observed) and the loss, in fixed point."""
    residuals, log_normalizers = SequenceBatch(is_first).pair_chances(
        scores, transitions
    )
    token_indices = np.arange(len(tags))
    prev_tags = np.where(is_first, -1, np.roll(tags, 1))
    residuals[token_indices, prev_tags, tags] -= 1
    residuals *= _FIXED_POINT_SCALE
    losses = (
        log_normalizers - scores[token_indices, tags] - transitions[prev_tags, tags]
    )
    return np.rint(residuals, out=residuals), int(
        np.round(losses * _FIXED_POINT_SCALE).sum()
    )


def _slots(tokens: Tokens) -> np.ndarray:
    """Hash token features into slots, with one row per feature and one column per token."""
    hashes = np.stack(list(tokens.features(_FEATURES)))
    return hashes * _HASH_MULTIPLIER >> (32 - _HASH_BITS)


def _to_dense_weights(kept: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Build a dense 64-bit weight matrix with one row per slot, zero-filled for unused slots."""
    dense_weights = np.zeros(
        (1 << _HASH_BITS, N_TAGS), np.result_type(weights, np.int64)
    )
    dense_weights[kept] = weights[: len(kept)]
    return dense_weights


def _scores(slots: np.ndarray, by_slot: np.ndarray) -> np.ndarray:
    scores = by_slot.take(slots[0], axis=0)
    for feature_slots in slots[1:]:
        scores += by_slot.take(feature_slots, axis=0)
    return scores


def _transitions(weights: np.ndarray) -> np.ndarray:
    """Return the transition weights, masked so that an I tag can only follow the same label."""
    prev_tags = np.arange(N_TAGS + 1)[:, None]
    tags = np.arange(N_TAGS)
    is_allowed = (tags == 0) | (tags % 2 == 1) | (prev_tags + prev_tags % 2 == tags)
    return weights[-(N_TAGS + 1) :] + np.where(is_allowed, 0, _IMPOSSIBLE_SCORE)


def _batch_texts(texts: Sequence[str]) -> Iterator[Sequence[str]]:
    """Yield consecutive batches bounded by character count. An oversized text is its own batch."""
    start = n_chars = 0
    for end, text in enumerate(texts):
        if n_chars and n_chars + len(text) > _BATCH_CHARS:
            yield texts[start:end]
            start, n_chars = end, 0
        n_chars += len(text)
    yield texts[start:]
