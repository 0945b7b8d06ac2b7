"""Detect personally identifiable information (PII) in an unlabelled corpus using weak supervision.

Labeling functions vote on every candidate span in the corpus. Expectation-maximisation over the
vote counts estimates each function's accuracy, and from that the probability that each candidate is
PII. A span classifier trained on these soft labels makes the final prediction (Ratner et al., 2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understudy.llm.arrays import (
    to_list_array,
    to_struct_array,
    flatten_lists,
    lengths_to_offsets,
)
from understudy.llm.frames import stratified_sample, with_text_fields
from understudy.llm.label_model import LabelModel
from understudy.llm.logistic import Classifier, Ftrl, SparseRows
from understudy.llm.pii_candidates import KINDS, Candidate, find_candidates
from understudy.llm.pii_labelers import LABELERS, N_FEATURES, Mention
from understudy.llm.pii_names import Gazetteer
from understudy.sources.workspace import Scratch

_CANDIDATE_VOTES_SCHEMA = (
    "ballots array<struct<kind: int, votes: array<int>, features: array<int>>>"
)
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, is_base: boolean>>"
)
_OPTIMIZER = Ftrl(alpha=0.5, beta=1.0, l1=0.5, l2=0.1)


@dataclass(frozen=True)
class PiiModel:
    """A PII detection model trained on a corpus.

    Attributes:
        gazetteer: Known names used by the labeling functions.
        labels: Label model with the estimated accuracy of each labeling function.
        classifier: Classifier that scores each loose candidate.
        least_probability: Minimum probability required to accept a loose candidate.
    """

    gazetteer: Gazetteer
    labels: LabelModel
    classifier: Classifier
    least_probability: float = 0.7

    @property
    def reliabilities(self) -> dict[str, float]:
        """Estimated accuracy of each labeling function when it does not abstain."""
        return dict(zip(LABELERS, self.labels.reliabilities.tolist(), strict=True))

    def spans(self, text: str) -> list[Candidate]:
        """Return the base spans and accepted loose candidates, sorted by kind and then position."""
        candidates = find_candidates(text, self.gazetteer)
        if loose_spans := [span for span in candidates if not span.is_base]:
            features = [
                Mention(text, span, self.gazetteer).features() for span in loose_spans
            ]
            probabilities = self.classifier.probabilities(SparseRows.of_sets(features))[
                :, 1
            ]
            candidates = [span for span in candidates if span.is_base]
            candidates += [
                loose_spans[i]
                for i in np.flatnonzero(probabilities >= self.least_probability)
            ]
        return sorted(
            candidates, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
        )


def train_pii_model(
    documents: DataFrame, gazetteer: Gazetteer = Gazetteer(), sample_rows: int = 20_000
) -> PiiModel:
    """Train a PII model on the full ``text`` of every document, treating null as empty.

    Labeling function accuracies are estimated from all candidates, but only one count per kind and
    vote combination is collected to the driver. The classifier is fitted on a stratified sample of
    at most ``sample_rows`` distinct candidates, roughly balanced across those combinations. If the
    corpus has no candidates, the classifier learns nothing and rejects every loose candidate.
    """

    def compute_batch_votes(texts: pa.Array) -> pa.StructArray:
        return _compute_candidate_votes(texts, gazetteer)

    with Scratch(documents.sparkSession) as scratch:
        votes = with_text_fields(
            documents.select("text"), compute_batch_votes, _CANDIDATE_VOTES_SCHEMA
        )
        votes = votes.selectExpr("inline(ballots)")
        votes = scratch.stage(
            votes.selectExpr("struct(kind, votes) AS ballot", "features")
        )
        vote_counts = (
            votes.groupBy("ballot").count().select("ballot.*", "count").toArrow()
        )
        sample = stratified_sample(votes, "ballot", "features", sample_rows)
        sample = sample.select("ballot.*", "features").toArrow()

    initial_accuracies = np.array(list(LABELERS.values()))
    counts = vote_counts["count"].to_numpy()
    label_model = LabelModel.fit(
        *_extract_kinds_and_votes(vote_counts), counts, len(KINDS), initial_accuracies
    )

    posteriors = label_model.posteriors(*_extract_kinds_and_votes(sample))
    features, offsets = flatten_lists(sample["features"])
    examples = SparseRows(features, np.ones(len(features)), offsets)
    classifier = _OPTIMIZER.fit(
        examples, np.stack([1 - posteriors, posteriors], axis=1), N_FEATURES
    )
    return PiiModel(gazetteer, label_model, classifier)


def find_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Add or replace a ``spans`` column with the PII found in each full ``text``.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and an ``is_base``
    flag for strict pattern matches, which are always included. Spans may overlap. Null or empty
    texts have no spans, identical texts get identical spans, and empty input gives an empty result.
    """

    def find_batch_spans(texts: pa.Array) -> pa.StructArray:
        types = [pa.string(), pa.int64(), pa.int64(), pa.bool_()]
        span_type = pa.struct(zip(Candidate._fields, types, strict=True))
        spans_per_text = [model.spans(text or "") for text in texts.to_pylist()]
        return to_struct_array(spans=pa.array(spans_per_text, pa.list_(span_type)))

    return with_text_fields(documents, find_batch_spans, _SPANS_SCHEMA)


def redact_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each span detected by ``find_pii`` with a tag for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged under the tag of the earliest span, or the longest on a tie. All
    rows are kept. ``n_chars``, if present, is recomputed for modified texts. Texts without spans,
    including nulls, and all other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.StructArray:
        redacted_texts = [
            _redact_spans(text, model.spans(text or "")) for text in texts.to_pylist()
        ]
        return to_struct_array(changed=pa.array(redacted_texts, pa.string()))

    nested = documents.select(F.struct("*").alias("row"), "text")
    output_row = F.col("row").withField("text", F.coalesce("changed", "row.text"))
    if "n_chars" in documents.columns:
        output_row = output_row.withField(
            "n_chars", F.coalesce(F.length("changed"), "row.n_chars")
        )
    redacted = with_text_fields(nested, redact_batch, "changed string")
    return redacted.select(output_row.alias("row")).select("row.*")


def _compute_candidate_votes(texts: pa.Array, gazetteer: Gazetteer) -> pa.StructArray:
    kinds, votes, features, counts = [], [], [], []
    for text in texts.fill_null("").to_pylist():
        candidates = find_candidates(text, gazetteer)
        counts.append(len(candidates))
        for span in candidates:
            mention = Mention(text, span, gazetteer)
            kinds.append(KINDS.index(span.kind))
            votes.append(mention.votes)
            features.append(mention.features())
    candidate_votes = to_struct_array(
        kind=pa.array(kinds, pa.int32()),
        votes=pa.array(votes, pa.list_(pa.int32())),
        features=pa.array(features, pa.list_(pa.int32())),
    )
    return to_struct_array(
        ballots=to_list_array(candidate_votes, lengths_to_offsets(counts))
    )


def _extract_kinds_and_votes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    votes, _ = flatten_lists(table["votes"])
    return table["kind"].to_numpy(), votes.reshape(-1, len(LABELERS))


def _redact_spans(text: str | None, spans: list[Candidate]) -> str | None:
    """Return the text with spans replaced by tags, or None if there are no spans."""
    if not spans:
        return None
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join(parts) + text[position:]
