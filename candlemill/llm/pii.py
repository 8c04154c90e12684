"""PII detection using regexes for four entity types and a conditional random field (CRF) over token shapes for the rest.

Each line is a sequence of word and punctuation tokens with BIO (begin, inside, outside) labels. A token's features are
the shapes in its context window (case, digits, length, spacing) and a small vocabulary of frequent training words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.crf import ChainCRF, fit_crf
from candlemill.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from candlemill.llm.rows import pack_rows, unpack_rows
from candlemill.llm.tokens import Tokens, iter_text_batches

Span = tuple[str, int, int]

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_LENGTH_BUCKETS = (2, 3, 4, 5, 8, 12, 16, 20, 21, 32)
_SHAPE_WINDOW = range(-3, 5)
_WORD_WINDOW = range(-3, 4)
_LONG_TOKEN, _TELLING_START = 16, 4


def _encode_token_shapes(tokens: Tokens) -> np.ndarray:
    """Bit-pack each token's character classes, first character class, length bucket and spacing into an integer."""
    alphabet = tokens.alphabet
    is_upper = np.strings.isupper(alphabet)
    is_digit = np.strings.isdigit(alphabet)
    is_other_letter = np.strings.isalnum(alphabet) & ~is_upper & ~is_digit
    classes = (
        (is_other_letter + 2 * is_upper + 4 * is_digit)
        .astype(np.uint8)
        .take(tokens.points)
    )
    class_mask = np.bitwise_or.reduceat(classes, tokens.start).astype(np.int64)
    first_class = classes[tokens.start]
    length_bucket = np.searchsorted(
        _LENGTH_BUCKETS, tokens.end - tokens.start, side="right"
    )
    is_adjacent = tokens.start == np.roll(tokens.end, 1)
    return (
        np.where(class_mask == 0, tokens.points[tokens.start], length_bucket) << 7
        | class_mask << 4
        | first_class << 1
        | is_adjacent
    )


def _hash_tokens(tokens: Tokens) -> np.ndarray:
    """Return a case-insensitive hash of each token, or 0 if it does not start with a letter.

    Long tokens, such as access keys, are hashed by prefix only.
    """
    end = np.where(
        tokens.end - tokens.start < _LONG_TOKEN,
        tokens.end,
        tokens.start + _TELLING_START,
    )
    starts_with_letter = np.strings.isalpha(tokens.alphabet)[
        tokens.points[tokens.start]
    ]
    return tokens.caseless_hasher()(tokens.start, end) * starts_with_letter


def _lookup_vocab_ids(vocab: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Map values to IDs in the sorted `vocab`, starting at 2. ID 1 is out-of-vocabulary and 0 is padding."""
    indices = np.searchsorted(vocab, values)
    return np.where(
        len(vocab) and vocab.take(indices, mode="clip") == values, indices + 2, 1
    )


@dataclass(frozen=True)
class _Vocabulary:
    """The token shapes and word hashes that have dedicated features."""

    shapes: np.ndarray
    words: np.ndarray

    def feature_count(self) -> int:
        return len(_SHAPE_WINDOW) * (len(self.shapes) + 2) + len(_WORD_WINDOW) * (
            len(self.words) + 2
        )

    def features(self, tokens: Tokens, is_line_start: np.ndarray) -> np.ndarray:
        """Return feature IDs with one row per offset in the shape and word windows. Windows never cross lines."""
        padding = max(map(abs, [*_SHAPE_WINDOW, *_WORD_WINDOW]))
        padded_positions = np.arange(len(tokens)) + padding * np.cumsum(is_line_start)
        feature_rows, base_id = [], 0
        for vocab, encode, window in (
            (self.shapes, _encode_token_shapes, _SHAPE_WINDOW),
            (self.words, _hash_tokens, _WORD_WINDOW),
        ):
            vocab_ids = np.zeros(
                len(tokens) + padding * (is_line_start.sum() + 1), np.int32
            )
            vocab_ids[padded_positions] = _lookup_vocab_ids(vocab, encode(tokens))
            for offset in window:
                feature_rows.append(vocab_ids.take(padded_positions + offset) + base_id)
                base_id += len(vocab) + 2
        return np.array(feature_rows)


@dataclass(frozen=True)
class PiiTagger:
    """A trained BIO tagger. Label 0 is outside; labels 2k + 1 and 2k + 2 begin and continue a span of `kinds[k]`."""

    kinds: Sequence[str]
    vocabulary: _Vocabulary
    field: ChainCRF

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans from the most likely label sequence for each text."""
        tokens = Tokens(texts, with_marks=True)
        is_line_start = tokens.opens_line()
        labels = self.field.decode(
            self.vocabulary.features(tokens, is_line_start), is_line_start
        )
        kind_ids = (labels - 1) // 2
        spans_by_text = [[] for _ in texts]
        span_arrays = tokens.spans(
            labels > 0,
            is_line_start | (labels % 2 == 1) | (kind_ids != np.roll(kind_ids, 1)),
        )
        for first_token, text_index, start, end in zip(
            *(array.tolist() for array in span_arrays)
        ):
            spans_by_text[text_index].append(
                (self.kinds[kind_ids[first_token]], start, end)
            )
        return spans_by_text


def train_pii_tagger(
    examples: DataFrame,
    max_examples: int = 5000,
    max_characters: int = 2000,
    min_count: int = 8,
    epochs: int = 8,
) -> PiiTagger:
    """Train a tagger on a small table of `text` and `spans` (`kind`, with `start` and `end` in code points).

    Uses a deterministic sample of up to `max_examples` distinct examples no longer than `max_characters`. A word needs
    at least `min_count` occurrences to enter the vocabulary, so rare names aren't memorised. Null texts and spans with
    a null field are skipped; null `spans` are treated as empty. A tagger trained on no examples tags nothing.
    """
    eligible_examples = (
        examples.filter(F.length("text") <= max_characters)
        .select("text", "spans")
        .distinct()
    )
    sample = (
        eligible_examples.orderBy(F.xxhash64("text", "spans"))
        .limit(max_examples)
        .collect()
    )
    annotations = [
        (text_index, span.kind, span.start, span.end)
        for text_index, example in enumerate(sample)
        for span in example.spans or ()
        if span and None not in (span.kind, span.start, span.end)
    ]
    kinds = sorted({kind for _, kind, _, _ in annotations})

    tokens = Tokens([example.text for example in sample], with_marks=True)
    labels = np.zeros(len(tokens), np.int32)
    for text_index, kind, start, end in annotations:
        span_labels = labels[tokens.within(text_index, start, end)]
        span_labels[:1], span_labels[1:] = (
            2 * kinds.index(kind) + 1,
            2 * kinds.index(kind) + 2,
        )

    words, counts = np.unique_counts(_hash_tokens(tokens))
    vocab = _Vocabulary(
        np.unique(_encode_token_shapes(tokens)), words[counts >= min_count]
    )
    is_line_start = tokens.opens_line()
    shape = (vocab.feature_count(), 2 * len(kinds) + 1)
    return PiiTagger(
        kinds,
        vocab,
        fit_crf(
            vocab.features(tokens, is_line_start), is_line_start, labels, shape, epochs
        ),
    )


def _merge_spans(text: str, tagged: list[Span]) -> list[Span]:
    """Return all regex spans plus the `tagged` spans that don't overlap them, sorted by kind and start offset."""
    pattern_spans = list(find_pattern_spans(text))
    if not tagged:
        return pattern_spans
    is_matched = np.zeros(len(text), bool)
    for _, start, end in pattern_spans:
        is_matched[start:end] = True
    spans = pattern_spans + [
        (kind, start, end)
        for kind, start, end in tagged
        if not is_matched[start:end].any()
    ]
    return sorted(
        spans, key=lambda span: ((*PATTERN_KINDS, span[0]).index(span[0]), span)
    )


def detect_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add a `spans` column with the PII in each row's text (`kind`, with `start` and `end` in code points).

    Regex matches take precedence: tagger spans that overlap one are dropped. Spans are sorted by kind (`PATTERN_KINDS`
    first, then the rest alphabetically) and then by start offset.

    Null and empty texts have no spans. Only `text` is read, without truncation, so duplicate rows get the same spans.
    Decoding ties favour the outside label. Empty input returns no rows. No shuffle is required.
    """

    @F.arrow_udf("array<struct<kind string, start int, end int>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        batches = (batch.to_pylist() for batch in iter_text_batches(texts))
        return pa.array(
            [
                spans
                for batch in batches
                for spans in map(_merge_spans, batch, tagger.tag(batch))
            ],
            _SPANS_TYPE,
        )

    return unpack_rows(pack_rows(docs, spans=detect_spans("text")), "spans")


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None or spans is None:
        return None
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with `[kind]`, merging overlapping spans. Returns null if either input is null."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                _redact_text(doc.as_py(), doc_spans.as_py())
                for doc, doc_spans in zip(texts, span_lists)
            ),
            pa.string(),
        )

    return redacted(text, spans)
