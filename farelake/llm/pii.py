"""Detection and redaction of personally identifiable information (PII).

Rule-based matches, identified by format alone, are always reported. In addition, generators produce
overlapping candidates, which boosted trees score on format and context. Candidates whose calibrated
probability meets the threshold for their kind are added in descending order of probability. Texts
are processed within their partitions, without a shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.boosting import BoostedTrees
from farelake.llm.calibration import Calibration
from farelake.llm.pii_candidates import (
    LEARNED_KINDS,
    N_FEATURES,
    PREFILTER_PATTERN,
    find_candidate_spans,
    features,
)
from farelake.llm.pii_examples import generate_synthetic_examples
from farelake.llm.pii_formats import RULE_BASED_KINDS, Span, find_rule_based_spans
from farelake.llm.tasks import apply_text_udf

KINDS = (*RULE_BASED_KINDS, *LEARNED_KINDS)

# Maximum number of labelled texts used to fit a model.
MAX_EXAMPLES = 6000

# Target precision. Each kind uses the lowest threshold that achieves it on the holdout set.
PRECISION = 0.98

TREES = 60
TREE_DEPTH = 5
LEARNING_RATE = 0.4

# Every n-th example is held out from tree training for calibration and threshold selection.
_HOLDOUT_INTERVAL = 4

# Number of candidates scored per batch, regardless of how many a single text contains.
_SCORING_BATCH_SIZE = 2**14


class PiiModel(NamedTuple):
    """Boosted trees, their calibration, and a probability threshold for each learned kind.

    Output columns depend only on each row's text. A null or empty text has no spans.
    """

    trees: BoostedTrees
    calibration: Calibration
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls, examples: Iterable[tuple[str, list[Span]]], precision: float = PRECISION
    ):
        """Fit a model on texts with all PII labelled. Only exact span matches count as positives.

        The model never predicts a kind that fails to reach the target precision on the holdout set.
        """
        feature_rows, labels, is_holdout = [], [], []
        for index, (text, spans) in enumerate(examples):
            true_spans = {(span.start, span.end) for span in spans}
            for candidate in find_candidate_spans(text):
                feature_rows.append(features(text, candidate))
                labels.append((candidate.start, candidate.end) in true_spans)
                is_holdout.append(index % _HOLDOUT_INTERVAL == 0)
        feature_rows, labels, is_holdout = (
            _to_feature_matrix(feature_rows),
            np.array(labels, float),
            np.array(is_holdout, bool),
        )
        train_data = feature_rows[~is_holdout], labels[~is_holdout]
        trees = BoostedTrees.fit(*train_data, TREES, TREE_DEPTH, LEARNING_RATE)
        kinds, margins, labels = (
            feature_rows[is_holdout, 0],
            trees.margins(feature_rows[is_holdout]),
            labels[is_holdout],
        )
        calibration = Calibration.fit(margins, labels, np.ones(len(labels)))
        thresholds = [
            _find_precision_threshold(
                calibration.apply(margins[kinds == kind]),
                labels[kinds == kind],
                precision,
            )
            for kind in range(len(LEARNED_KINDS))
        ]
        return cls(trees, calibration, np.array(thresholds))

    def spans(self, text: Column | str = "text") -> Column:
        """Return the kind, start and end of each PII span, sorted by `KINDS` order and then by start."""
        return apply_text_udf(
            text, self.find, "array<struct<kind string, start long, end long>>"
        )

    def redacted(self, text: Column | str = "text") -> Column:
        """Replace each group of overlapping spans with a `<KIND>` placeholder. Nulls are preserved."""
        return apply_text_udf(text, self._redact, "string")

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the PII spans detected in each text."""
        candidate_texts = _prefilter_texts(texts)
        scored_spans = {row: [] for row in candidate_texts}
        for row, probability, span in self._likely(candidate_texts):
            scored_spans[row].append((probability, span))
        spans_by_row = {
            row: _select_spans(text, scored_spans[row])
            for row, text in candidate_texts.items()
        }
        return [spans_by_row.get(row, []) for row in range(len(texts))]

    def _likely(self, texts: dict[int, str]) -> Iterator[tuple[int, float, Span]]:
        candidates = (
            (row, span)
            for row, text in texts.items()
            for span in find_candidate_spans(text)
        )
        while batch := list(islice(candidates, _SCORING_BATCH_SIZE)):
            feature_rows = _to_feature_matrix(
                [features(texts[row], span) for row, span in batch]
            )
            probabilities = self.calibration.apply(self.trees.margins(feature_rows))
            for index in np.flatnonzero(
                probabilities >= self.thresholds[feature_rows[:, 0]]
            ):
                yield batch[index][0], probabilities[index], batch[index][1]

    def _redact(self, texts: pa.Array) -> pa.Array:
        spans_by_row = self.find(texts)
        redacted_texts = [
            _redact_spans(_decode_text(text), spans)
            for text, spans in zip(texts, spans_by_row)
            if spans
        ]
        has_pii = pa.array(map(bool, spans_by_row), pa.bool_())
        return pc.replace_with_mask(
            texts, has_pii, pa.array(redacted_texts, texts.type)
        )


@cache
def default_pii_model() -> PiiModel:
    """Return the model trained on `generate_synthetic_examples`. It is deterministic across runs."""
    return PiiModel.fit(generate_synthetic_examples(MAX_EXAMPLES))


def fit_pii_model(
    labelled_docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    precision: float = PRECISION,
) -> PiiModel:
    """Fit a model on up to `max_examples` rows of `text` and `spans`, sampled by text hash."""
    examples = (
        labelled_docs.select("text", "spans").dropna().orderBy(F.xxhash64("text"))
    )
    return PiiModel.fit(examples.head(max_examples), precision)


def redact_documents(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Redact `text`, keeping all rows and columns. Update `n_chars`, if present, where text changes."""
    column_updates = {"text": (redacted_text := model.redacted("text"))}
    if "n_chars" in docs.columns:
        length = F.length(redacted_text).cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = F.when(
            redacted_text != F.col("text"), length
        ).otherwise(F.col("n_chars"))
    return docs.withColumns(column_updates)


def _prefilter_texts(texts: pa.Array) -> dict[int, str]:
    """Return the texts that may contain PII, keyed by row index."""
    row_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist()
    return {row: _decode_text(texts[row]) for row in row_indices}


def _decode_text(text: pa.Scalar) -> str:
    return text.as_buffer().to_pybytes().decode(errors="replace")


def _select_spans(text: str, scored_spans: list[tuple[float, Span]]) -> list[Span]:
    """Return rule-based spans plus scored spans that survive non-maximum suppression and add coverage."""
    spans = find_rule_based_spans(text)
    rule_mask, model_mask = np.zeros((2, len(text) if scored_spans else 0), bool)
    for _, start, end in spans:
        rule_mask[start:end] = True
    for _, span in sorted(
        scored_spans, key=lambda item: (-item[0], item[1].start - item[1].end, item[1])
    ):
        span_slice = slice(span.start, span.end)
        if not model_mask[span_slice].any():
            model_mask[span_slice] = True
            if not rule_mask[span_slice].all():
                spans.append(span)
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves `precision`, or infinity if none does."""
    for threshold in np.union1d(probabilities[probabilities > 0.5], [0.5]):
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= precision:
            return threshold
    return np.inf


def _to_feature_matrix(feature_rows: list[tuple[int, ...]]) -> np.ndarray:
    return np.array(feature_rows, np.int64).reshape(-1, N_FEATURES)
