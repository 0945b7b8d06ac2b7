"""Score texts for toxicity using weak supervision (Ratner et al., 2017).

1. Voters (labelling functions based on word lists and patterns) are applied to every document.
   If labels are available, additional word lists are learned from them.
2. A generative label model estimates the voters' accuracies and correlations from all votes, and
   assigns each document a probability of being toxic.
3. A linear classifier is trained on those probabilistic labels. It also uses bag-of-words features,
   so it generalizes to abusive language that co-occurs with the voters' terms.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understudy.llm.arrays import (
    to_list_array,
    to_struct_array,
    flatten_lists,
    release_memory,
)
from understudy.llm.correlated_votes import CorrelatedVotes
from understudy.llm.frames import (
    broadcast_if_small,
    stratified_sample,
    with_text_fields,
)
from understudy.llm.logistic import Classifier, Ftrl, SparseRows
from understudy.llm.toxic_terms import learn_toxic_terms
from understudy.llm.toxicity_voters import (
    BUILT_IN_VOTERS,
    BagsOfWords,
    Voter,
    build_voters,
)
from understudy.operators.frames import lookup_join, create_local_frame, summarize
from understudy.sources.workspace import Scratch

# The driver collects one row per vote combination, so this caps the result at about a million rows.
MAX_VOTERS = 20

_HASH_BUCKETS = 1 << 18
_STEM_LENGTH = 5
# Word and stem features are occurrences per 100 words, treating shorter texts as 100 words long.
# Rates below the floor are zeroed, so a text of any length has at most 4,000 features.
_RATE_BASE = 100
_RATE_FLOOR = 0.05
_RATE_CEILING = 3
# Scaled-down features need larger weights, so they are regularized more. Votes have the value 1.
_RATE_SCALE = 0.1

_OPTIMIZER = Ftrl(alpha=0.3, beta=0.1, l1=0.05, l2=0.1, epochs=4)
_EXAMPLE_SCHEMA = "target double, features array<int>, values array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity model: the voters, their label model and the scoring classifier."""

    voters: tuple[Voter, ...]
    label_model: CorrelatedVotes
    classifier: Classifier

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is toxic."""
        bags = BagsOfWords(texts)
        return self.classifier.probabilities(
            _build_features(bags, bags.votes(self.voters))
        )[:, 1]

    def voter_report(self) -> list[dict]:
        """Return each voter's estimated precision, recall and dependency on another voter."""
        model = self.label_model
        return [
            {
                "voter": voter.name,
                "precision": float(model.precisions[i]),
                "recall": float(model.recalls[i]),
                "depends_on": self.voters[parent].name if parent >= 0 else None,
                "correlation": float(model.correlations[i]),
            }
            for i, (voter, parent) in enumerate(
                zip(self.voters, model.parents, strict=True)
            )
        ]


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = BUILT_IN_VOTERS,
    sample_size: int = 9000,
    max_terms: int = 5000,
) -> ToxicityModel:
    """Train a toxicity model from the votes on all ``documents`` and any available labels.

    Null texts are treated as empty. Documents with a null ID, or with null or conflicting labels,
    are treated as unlabelled, and labels with no matching document are ignored. Duplicate rows
    each contribute to the vote counts. Other columns are ignored. If ``documents`` is empty, the
    model scores every text 0.1.

    Args:
        documents: DataFrame with a ``text`` column, plus ``doc_id`` if labels are provided.
        labels: Optional DataFrame with ``doc_id`` and ``toxic`` (0 or 1) columns.
        voters: Predefined voters. The total, including the seven learned voters, must not exceed
            ``MAX_VOTERS``.
        sample_size: Maximum number of distinct texts used to fit the classifier, stratified about
            evenly across likely toxic, uncertain and likely clean texts. A single task holds their
            features, at up to 32 KB per text. Word counts and votes still use all rows.
        max_terms: Maximum size of the learned word list.
    """
    id_columns = [] if labels is None else ["doc_id"]
    texts = documents.selectExpr(*id_columns, "coalesce(string(text), '') AS text")
    with Scratch(documents.sparkSession) as scratch:
        valid_labels, voters = None, tuple(voters)
        if labels is not None:
            valid_labels = scratch.stage(_get_consistent_labels(labels))
            labelled = texts.join(broadcast_if_small(valid_labels), "doc_id")
            voters += build_voters(learn_toxic_terms(labelled, scratch, max_terms))
        if len(voters) > MAX_VOTERS:
            raise ValueError(
                f"at most {MAX_VOTERS} voters can take part; merge some word lists"
            )
        vote_masks = scratch.stage(_compute_vote_masks(texts, voters))
        label_model, posteriors = _fit_label_model(
            vote_masks, valid_labels, len(voters)
        )
        sample = _sample_texts(texts, vote_masks, posteriors, sample_size, scratch)
        return ToxicityModel(
            voters, label_model, _fit_classifier(sample, voters, label_model)
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, replacing any existing column of that name.

    The score depends only on the full ``text``, so duplicate texts get the same score. Null texts
    are treated as empty, and empty input produces an empty result.
    """
    return with_text_fields(
        documents,
        lambda texts: to_struct_array(score=model.scores(texts)),
        "score double",
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all input columns."""
    packed = documents.select(F.struct("*").alias("row"), "text")
    return (
        score_toxicity(packed, model).filter(F.col("score") < threshold).select("row.*")
    )


def _get_consistent_labels(labels: DataFrame) -> DataFrame:
    keyed = labels.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "int(toxic) AS toxic"
    )
    label_means = summarize(
        keyed.filter("toxic IN (0, 1)"), ["doc_id"], mean="avg(toxic)"
    )
    return label_means.filter("mean IN (0, 1)").selectExpr(
        "doc_id", "mean = 1 AS is_toxic"
    )


def _compute_vote_masks(documents: DataFrame, voters: Sequence[Voter]) -> DataFrame:
    """Replace ``text`` with its hash (``key``) and a bitmask of its votes (``ballot``)."""

    def encode_votes(texts: pa.Array) -> pa.StructArray:
        return to_struct_array(
            ballot=BagsOfWords(texts).votes(voters) @ (1 << np.arange(len(voters)))
        )

    keyed = documents.selectExpr("*", "xxhash64(text) AS key")
    return with_text_fields(keyed, encode_votes, "ballot long").drop("text")


def _fit_label_model(
    vote_masks: DataFrame, labels: DataFrame | None, n_voters: int
) -> tuple[CorrelatedVotes, DataFrame]:
    """Fit the label model and return it with the ``posterior`` of each observed ``ballot``."""
    if labels is None:
        vote_masks = vote_masks.withColumn("is_toxic", F.lit(None).cast("boolean"))
    else:
        vote_masks = lookup_join(vote_masks, labels, ["doc_id"], "left")
    counts = summarize(
        vote_masks,
        ["ballot"],
        unlabelled="count_if(is_toxic IS NULL)",
        clean="count_if(NOT is_toxic)",
        toxic="count_if(is_toxic)",
    )
    distinct_masks, unlabelled, *labelled = map(
        np.asarray, counts.toArrow().sort_by("ballot").columns
    )
    votes = distinct_masks[:, None] >> np.arange(n_voters) & 1
    model = CorrelatedVotes.fit(votes, unlabelled, np.stack(labelled, axis=1))
    posteriors = zip(
        distinct_masks.tolist(), model.posteriors(votes).tolist(), strict=True
    )
    return model, create_local_frame(
        vote_masks.sparkSession, posteriors, "ballot long, posterior double"
    )


def _sample_texts(
    documents: DataFrame,
    vote_masks: DataFrame,
    posteriors: DataFrame,
    sample_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Sample distinct texts, stratified by posterior.

    Sampling runs on the staged keys so that only the selected texts are shuffled.
    """
    strata = vote_masks.join(F.broadcast(posteriors), "ballot").selectExpr(
        "int(round(2 * posterior)) AS stratum", "key"
    )
    sampled_keys = scratch.stage(
        stratified_sample(strata, "stratum", "key", sample_size).select("key")
    )
    keyed = documents.selectExpr("xxhash64(text) AS key", "text")
    return keyed.join(F.broadcast(sampled_keys), "key", "left_semi").distinct()


def _fit_classifier(
    sample: DataFrame, voters: Sequence[Voter], label_model: CorrelatedVotes
) -> Classifier:
    n_features = _HASH_BUCKETS + len(voters)

    def build_examples(texts: pa.Array) -> pa.StructArray:
        bags = BagsOfWords(texts)
        votes = bags.votes(voters)
        matrix = _build_features(bags, votes)
        return to_struct_array(
            target=label_model.posteriors(votes),
            features=to_list_array(matrix.features.astype(np.int32), matrix.offsets),
            values=to_list_array(matrix.values.astype(np.float32), matrix.offsets),
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            table = pa.Table.from_batches(all_batches)
            features, offsets = flatten_lists(table["features"])
            matrix = SparseRows(features, flatten_lists(table["values"])[0], offsets)
            targets = table["target"].to_numpy()
            fitted = _OPTIMIZER.fit(
                matrix, np.stack([1 - targets, targets], axis=1), n_features
            )
            params = {
                "columns": fitted.columns,
                "weights": fitted.weights,
                "bias": fitted.bias,
            }
            yield pa.record_batch(
                {name: [param.ravel()] for name, param in params.items()}
            )
            release_memory()

    examples = with_text_fields(sample, build_examples, _EXAMPLE_SCHEMA).drop("text")
    single_partition = examples.repartition(1).sortWithinPartitions("key")
    schema = "columns array<int>, weights array<float>, bias array<float>"
    fitted = single_partition.mapInArrow(fit_partition, schema).toArrow()
    if not len(fitted):
        log_priors = np.log([1 - label_model.prior, label_model.prior])
        return Classifier(
            np.full(n_features, -1, np.int32), np.empty((2, 0)), log_priors
        )
    columns, weights, bias = (flatten_lists(column)[0] for column in fitted.columns)
    return Classifier(columns, weights.reshape(2, -1), bias)


def _build_features(bags: BagsOfWords, votes: np.ndarray) -> SparseRows:
    """Build each text's sparse features: hashed word and stem frequencies, followed by votes."""
    keys = [
        bags.owners << 32 | _slots(terms, seed)[bags.words]
        for seed, terms in enumerate((bags.vocabulary, bags.beginnings(_STEM_LENGTH)))
    ]
    keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(inverse, np.tile(bags.counts, 2))
    rates = _RATE_BASE * counts / np.maximum(bags.n_words, _RATE_BASE)[keys >> 32]
    is_frequent = rates >= _RATE_FLOOR

    text_idx, voter_idx = np.nonzero(votes)
    keys = np.concatenate(
        [keys[is_frequent], text_idx << 32 | _HASH_BUCKETS + voter_idx]
    )
    values = _RATE_SCALE * np.minimum(rates[is_frequent], _RATE_CEILING)
    values = np.concatenate([values, np.ones(len(text_idx))])
    order = np.argsort(keys, kind="stable")
    offsets = np.searchsorted(keys[order] >> 32, np.arange(len(votes) + 1))
    return SparseRows(keys[order] & 0xFFFFFFFF, values[order], offsets)


def _slots(terms: pa.Array, seed: int) -> np.ndarray:
    encoded = terms.view(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        (xxhash.xxh32_intdigest(term, seed) for term in encoded), np.int64
    )
    return hashes % _HASH_BUCKETS
