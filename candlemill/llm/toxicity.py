"""Toxicity scoring: a conditional random field tags toxic words, and its marginals give document scores and spans.

Each sentence is a linear chain of words labelled clean or toxic. A word's features are the word itself, its prefixes
and the previous word. When only document-level labels are available, the words that best distinguish toxic documents
from clean ones are inferred to be toxic. Logistic regression maps the expected number of toxic words to the score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from candlemill.llm.crf import ChainCRF, fit_crf
from candlemill.llm.order_minhash import OrderMinHash, hash_words
from candlemill.llm.rows import pack_rows, unpack_rows
from candlemill.llm.tokens import Tokens, iter_text_batches
from candlemill.operators.joins import join_lookup
from candlemill.session import create_literal_df
from candlemill.storage.scratch import materialize, scratch_scope

TOXICITY_THRESHOLD = 0.5

_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
_FEATURE_BITS = 20
_PREDICTION_SCHEMA = (
    "struct<score double, spans array<struct<start int, end int, probability double>>>"
)

# Marginals up to this value are ignored as noise; otherwise they would add up to toxic words in any long enough text.
_BACKGROUND = 0.05

# A cue is a feature with at least this toxic-to-clean frequency ratio and this G statistic. It must also reach this
# fraction of the strongest cue in the same document, which otherwise explains the label by itself.
_CUE_RATIO = 10.0
_CUE_EVIDENCE = 10.0
_CUE_SHARE = 0.3


def _build_word_features(words: Tokens, is_sentence_start: np.ndarray) -> np.ndarray:
    """Build hashed features, one row per feature type: bias, previous word, current word and its prefixes."""
    hasher = words.caseless_hasher()
    word_hashes = hasher(words.start, words.end)
    hashes = [
        np.zeros_like(word_hashes),
        np.roll(word_hashes, 1) * ~is_sentence_start,
        word_hashes,
    ]
    hashes += [
        hasher(words.start, np.minimum(words.start + length, words.end))
        for length in _PREFIX_LENGTHS
    ]
    salted = (
        row * np.uint64(2 * feature_type + 1) for feature_type, row in enumerate(hashes)
    )
    return np.array([row >> (64 - _FEATURE_BITS) for row in salted], np.int32)


def _build_document_features(
    toxic_probs: np.ndarray, doc_indices: np.ndarray, documents: int
) -> np.ndarray:
    """Build one row per document: bias, maximum marginal, and log-scaled expected toxic word count and density."""
    expected_counts = np.bincount(
        doc_indices, toxic_probs * (toxic_probs > _BACKGROUND), documents
    )
    max_probs = np.zeros(documents)
    np.maximum.at(max_probs, doc_indices, toxic_probs)
    toxic_percent = (
        100 * expected_counts / (np.bincount(doc_indices, minlength=documents) + 20)
    )
    return np.column_stack(
        [
            np.ones(documents),
            max_probs,
            np.log1p(expected_counts),
            np.log1p(5 * toxic_percent),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """The CRF tagger and the scoring coefficients. The model takes 8 MB regardless of the training set size."""

    tagger: ChainCRF
    coefficients: np.ndarray

    def assess(self, texts: list[str]) -> pa.StructArray:
        """Predict the toxicity `score` and toxic `spans` of each text."""
        words = Tokens(texts)
        is_sentence_start = words.opens_sentence()
        toxic_probs = self.tagger.marginals(
            _build_word_features(words, is_sentence_start), is_sentence_start
        )[1]
        scores = _sigmoid(
            _build_document_features(toxic_probs, words.owners(), len(texts))
            @ self.coefficients
        )
        scores[np.diff(words.bounds) == 0] = 0

        first_word_indices, doc_indices, start, end = words.spans(
            toxic_probs > TOXICITY_THRESHOLD, is_sentence_start
        )
        fields = [
            start.astype(np.int32),
            end.astype(np.int32),
            np.maximum.reduceat(toxic_probs, first_word_indices),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "probability"])
        spans_by_doc = pa.ListArray.from_arrays(
            np.searchsorted(doc_indices, np.arange(len(texts) + 1)), spans
        )
        return pa.StructArray.from_arrays([scores, spans_by_doc], ["score", "spans"])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    spans: str | None = None,
    sample_documents: int = 2000,
    sample_characters: int = 4_000_000,
    epochs: int = 2,
) -> ToxicityModel:
    """Train a model on the texts in `docs`, joined on `doc_id` to the binary `toxic` column of `labels`.

    `spans` optionally names a column of `labels` with the `start` and `end` of toxic spans, in code points. Where it
    is null, the spans are inferred. The model is fitted to a deterministic sample: for each class, at most
    `sample_documents` untruncated texts totalling at most `sample_characters`.

    Null ids, texts and labels are skipped. Identical texts are deduplicated and count as toxic if any copy is labelled
    toxic. Near-duplicates with the same label are also deduplicated. If the training set is empty or has no toxic
    examples, every text scores below the threshold.
    """
    sample = _deduplicate_sample(
        _sample_training_examples(
            docs, labels, spans, sample_documents, sample_characters
        )
    )
    is_toxic = np.array([example.toxic for example in sample], bool)
    features, is_sentence_start, doc_indices, in_toxic_span = _featurize_sample(sample)
    is_unannotated = np.array([example.spans is None for example in sample], bool)
    word_labels = in_toxic_span | (
        _infer_toxic_words(features[2:], doc_indices, is_toxic)
        & is_unannotated[doc_indices]
    )

    tagger = fit_crf(
        features,
        is_sentence_start,
        word_labels.astype(np.int8),
        (1 << _FEATURE_BITS, 2),
        epochs,
    )
    batches = np.split(
        np.arange(len(doc_indices)),
        np.searchsorted(doc_indices, np.arange(100, len(sample), 100)),
    )
    toxic_probs = np.concatenate(
        [
            tagger.marginals(features[:, batch], is_sentence_start[batch])[1]
            for batch in batches
        ]
    )
    weights = np.array([example.weight for example in sample], float)
    return ToxicityModel(
        tagger,
        _fit_logistic_regression(
            _build_document_features(toxic_probs, doc_indices, len(sample)),
            is_toxic,
            weights,
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and the toxic `spans` to every row of `docs`.

    A span is a run of words that are more likely toxic than not, with its `start` and `end` in code points and its
    maximum word `probability`. Only `text` is read, without truncation, so identical texts and duplicate rows get the
    same score. Null texts and texts without words score 0 and have no spans. Empty input gives empty output. No shuffle
    is needed.
    """

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.assess(batch.to_pylist()) for batch in iter_text_batches(texts)]
        )

    return unpack_rows(
        pack_rows(docs, findings=predict("text")).select("*", "findings.*"),
        "score",
        "spans",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` whose `score_toxicity` score is below `threshold`, unchanged."""
    return unpack_rows(
        score_toxicity(pack_rows(docs, text=F.col("text")), model).filter(
            F.col("score") < threshold
        )
    )


@scratch_scope()
def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    spans: str | None,
    documents: int,
    characters: int,
) -> list[Row]:
    """Draw a stratified sample with `text`, `toxic`, `spans` and a `weight` that restores the class proportions."""
    spans_col = (
        F.col(spans) if spans else F.lit(None).cast("array<struct<start int, end int>>")
    ).alias("spans")
    label_aggs = [F.max("toxic").alias("toxic"), F.max("spans").alias("spans")]
    labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean"), spans_col)
        .groupBy("doc_id")
        .agg(*label_aggs)
    )
    texts = docs.filter("text IS NOT NULL").select(
        "doc_id", "text", F.xxhash64("text").alias("lot")
    )
    text_lengths = texts.select("doc_id", "lot", F.length("text").alias("length"))
    labelled = (
        join_lookup(text_lengths, labels.filter("toxic IS NOT NULL"), ["doc_id"])
        .groupBy("lot", "length")
        .agg(*label_aggs)
    )
    labelled = materialize(labelled, "labelled")

    class_sizes, sample_by_hash = dict(labelled.groupBy("toxic").count().collect()), {}
    for toxic, class_size in sorted(class_sizes.items()):
        eligible = labelled.filter(
            (F.col("toxic") == toxic) & (F.col("length") <= characters)
        )
        sampled = eligible.orderBy("lot").limit(documents).collect()
        sampled = sampled[
            : np.searchsorted(
                np.cumsum([row.length for row in sampled]), characters, side="right"
            )
        ]
        sample_by_hash |= {
            row.lot: {
                "toxic": toxic,
                "spans": row.spans,
                "weight": class_size / len(sampled),
            }
            for row in sampled
        }

    sampled_hashes = create_literal_df(
        docs.sparkSession,
        [(text_hash,) for text_hash in sample_by_hash],
        StructType().add("lot", LongType()),
    )
    sampled_texts = (
        texts.join(F.broadcast(sampled_hashes), "lot")
        .select("lot", "text")
        .distinct()
        .collect()
    )
    return [
        Row(text=text, **sample_by_hash[text_hash])
        for text_hash, text in sorted(sampled_texts)
    ]


def _deduplicate_sample(sample: list[Row]) -> list[Row]:
    """Drop near-duplicates with the same label. Otherwise every rare word in a large toxic cluster would look toxic."""
    minhash = OrderMinHash()
    seen = set()
    deduplicated = []
    for example, words in zip(sample, hash_words(_extract_texts(sample)), strict=True):
        sketches = (
            {
                (example.toxic, sketch)
                for sketch in minhash.sketch(minhash.shingles(words))
            }
            if len(words)
            else set()
        )
        if seen.isdisjoint(sketches):
            deduplicated.append(example)
        seen |= sketches
    return deduplicated


def _extract_texts(sample: list[Row]) -> pa.Array:
    return pa.array([example.text for example in sample], pa.string())


def _featurize_sample(sample: list[Row]) -> tuple[np.ndarray, ...]:
    """Return per-word arrays: features, sentence-start flags, document indices and annotated toxic span flags."""
    batches = [batch.to_pylist() for batch in iter_text_batches(_extract_texts(sample))]
    batch_results, offset = [], 0
    for texts in batches or [[]]:
        words = Tokens(texts)
        is_sentence_start = words.opens_sentence()
        in_toxic_span = np.zeros(len(words), bool)
        for doc_index, example in enumerate(sample[offset : offset + len(texts)]):
            for span in example.spans or ():
                if span and None not in (span.start, span.end):
                    in_toxic_span[words.within(doc_index, span.start, span.end)] = True
        batch_results.append(
            (
                _build_word_features(words, is_sentence_start),
                is_sentence_start,
                (words.owners() + offset).astype(np.int32),
                in_toxic_span,
            )
        )
        offset += len(texts)
    return tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*batch_results))


def _infer_toxic_words(
    features: np.ndarray, doc_indices: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Flag the words in toxic documents whose features include one of that document's strongest cues."""
    base_rate = (is_toxic[doc_indices].sum() + 1) / (len(doc_indices) + 2)
    cue_scores = np.zeros(len(doc_indices), np.float32)
    for row in features:
        doc_feature_pairs, _ = np.unique_counts(
            doc_indices.astype(np.int64) << _FEATURE_BITS | row
        )
        pair_docs, pair_features = np.divmod(doc_feature_pairs, 1 << _FEATURE_BITS)
        unique_features, inverse, doc_frequency = np.unique(
            pair_features, return_inverse=True, return_counts=True
        )
        toxic_rate = np.clip(
            np.bincount(inverse, is_toxic[pair_docs]) / doc_frequency, 1e-9, 1 - 1e-9
        )
        toxic_lift = toxic_rate / base_rate
        clean_lift = (1 - toxic_rate) / (1 - base_rate)
        g_statistic = (
            2
            * doc_frequency
            * (toxic_rate * np.log(toxic_lift) + (1 - toxic_rate) * np.log(clean_lift))
        )
        feature_scores = np.zeros(1 << _FEATURE_BITS, np.float32)
        feature_scores[unique_features] = g_statistic * (
            toxic_lift >= _CUE_RATIO * clean_lift
        )
        cue_scores = np.maximum(cue_scores, feature_scores[row])
    max_cue_scores = np.zeros(len(is_toxic), np.float32)
    np.maximum.at(max_cue_scores, doc_indices, cue_scores)
    return is_toxic[doc_indices] & (
        cue_scores
        >= np.maximum(_CUE_EVIDENCE, _CUE_SHARE * max_cue_scores[doc_indices])
    )


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression by Newton's method, lightly regularized towards predicting clean."""
    prior = np.array([-2.0, 0.0, 0.0, 0.0])
    coefficients = prior
    weights = weights * len(weights) / max(weights.sum(), 1)
    for _ in range(60):
        predicted = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (predicted - is_toxic)) + coefficients - prior
        )
        hessian = (
            features.T * (weights * predicted * (1 - predicted))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1.0, np.abs(step).sum())
    return coefficients
