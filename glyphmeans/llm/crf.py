"""A linear-chain conditional random field (CRF) over word shapes, vectorised across lines.

A token is a run of letters and digits, or any other single non-whitespace character. Its shape is
its character classes and binned length (or the character itself, if not alphanumeric), along with
whether whitespace precedes it. The words themselves are never used as features. Tags follow the BIO
scheme: *outside*, plus *begin* and *inside* for each span label. Based on Lafferty, McCallum and
Pereira, "Conditional random fields", 2001.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from glyphmeans.llm.batches import (
    run_start_mask,
    flatten_code_points,
    time_major_order,
    lengths_to_offsets,
)

Span = tuple[str, int, int]

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_MARK = 8
_SPACE = 16
_LENGTH_BINS = (2, 3, 4, 5, 6, 8, 12, 14, 17, 20, 21, 32)
_FEATURE_BITS = 14

# Each feature template combines the shapes at these offsets from the current token.
_CONTEXT_RADIUS = 4
_FEATURE_TEMPLATES = (
    *zip(range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)),
    (-1, 0),
    (0, 1),
    (-1, 0, 1),
)

_MINIBATCH_LINES = 64
_LEARNING_RATE = 0.5
_PRIOR = 8.0
_FORBIDDEN_SCORE = -1e4
_DECODE_BATCH_TOKENS = 4096


@dataclass(frozen=True)
class Tagger:
    """A trained CRF with emission (feature, tag) and transition (previous tag, tag) weights."""

    kinds: tuple[str, ...]
    emission: np.ndarray
    transition: np.ndarray

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Return the text index and (label, start, end) of each span on the Viterbi path."""
        tokens = _Tokens(texts)
        tags = np.zeros(len(tokens.start) + 1, np.int64)
        tags[tokens.order] = self._viterbi(tokens)
        first_tokens = np.flatnonzero(tags % 2)
        last_tokens = np.flatnonzero(
            (tags[:-1] > 0) & ((tags[1:] == 0) | (tags[1:] % 2 == 1))
        )
        text_indices = (
            np.searchsorted(tokens.offsets, tokens.start[first_tokens], "right") - 1
        )
        starts = tokens.start[first_tokens] - tokens.offsets[text_indices]
        ends = tokens.end[last_tokens] - tokens.offsets[text_indices]
        labels = (self.kinds[tag // 2] for tag in tags[first_tokens])
        return zip(text_indices.tolist(), zip(labels, starts.tolist(), ends.tolist()))

    def _scores(self, features: np.ndarray) -> np.ndarray:
        scores = self.emission.take(features[0], axis=0)
        for feature in features[1:]:
            scores += self.emission.take(feature, axis=0)
        return scores

    def _viterbi(self, tokens: _Tokens) -> np.ndarray:
        """Decode the best tags in time-major order. Each line starts from the outside state."""
        path_scores = np.empty((len(self.transition), len(tokens.order)), np.float32)
        for batch_start in range(0, path_scores.shape[1], _DECODE_BATCH_TOKENS):
            batch_slice = slice(batch_start, batch_start + _DECODE_BATCH_TOKENS)
            path_scores[:, batch_slice] = self._scores(
                tokens.features[:, batch_slice]
            ).T
        prev_scores = None
        for start, stop in tokens.steps:
            scores = path_scores[:, start:stop]
            if prev_scores is None:
                scores += self.transition[0, :, None]
            else:
                scores += (
                    prev_scores[:, None, : stop - start] + self.transition[:, :, None]
                ).max(axis=0)
            scores -= scores[0].copy()
            prev_scores = scores
        tags = np.empty(path_scores.shape[1], np.int64)
        next_tags = np.empty(0, np.int64)
        for start, stop in reversed(tokens.steps):
            path_scores[:, start : start + len(next_tags)] += self.transition[
                :, next_tags
            ]
            tags[start:stop] = next_tags = path_scores[:, start:stop].argmax(axis=0)
        return tags


def fit_tagger(
    texts: Sequence[str], spans: Sequence[Sequence[Span]], epochs: int
) -> Tagger:
    """Train a tagger by maximising the likelihood of the labelled spans with AdaGrad."""
    labels = tuple(
        sorted({label for text_spans in spans for label, _, _ in text_spans})
    )
    tag_ids = np.arange(2 * len(labels) + 1)
    is_continuation = (tag_ids[:, None] == tag_ids) | (tag_ids[:, None] == tag_ids - 1)
    tagger = Tagger(
        labels,
        np.zeros((len(_FEATURE_TEMPLATES) << _FEATURE_BITS, len(tag_ids)), np.float32),
        np.where(
            (tag_ids > 0) & (tag_ids % 2 == 0) & ~is_continuation, _FORBIDDEN_SCORE, 0
        ).astype(np.float32),
    )
    # Initially bias every shape towards the outside tag so that unseen text is left untagged.
    tagger.emission.reshape(len(_FEATURE_TEMPLATES), -1, len(tag_ids))[
        _FEATURE_TEMPLATES.index((0,)), :, 0
    ] = _PRIOR
    minibatches = []
    for start in range(0, len(texts), _MINIBATCH_LINES):
        tokens = _Tokens(pa.array(texts[start : start + _MINIBATCH_LINES], pa.string()))
        minibatches.append(
            (tokens, tokens.tags(spans[start : start + _MINIBATCH_LINES], labels))
        )
    squared_grad_sums = [
        np.full_like(weights, 1.0) for weights in (tagger.emission, tagger.transition)
    ]
    for tokens, tags in minibatches * epochs:
        token_grad, transition_grad = _gradient(tagger, tokens, tags)
        feature_ids, inverse = np.unique(tokens.features, return_inverse=True)
        emission_grad = np.zeros((len(feature_ids), len(tag_ids)))
        np.add.at(emission_grad, inverse.reshape(tokens.features.shape), token_grad)
        squared_grad_sums[0][feature_ids] += emission_grad**2
        squared_grad_sums[1] += transition_grad**2
        tagger.emission[feature_ids] += (
            _LEARNING_RATE * emission_grad / np.sqrt(squared_grad_sums[0][feature_ids])
        )
        tagger.transition[:] += (
            _LEARNING_RATE * transition_grad / np.sqrt(squared_grad_sums[1])
        )
    return tagger


def _gradient(
    tagger: Tagger, tokens: _Tokens, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return observed minus expected counts of token tags and transitions, using forward-backward."""
    scores = tagger._scores(tokens.features).astype(np.float64)
    emission = np.exp(scores - scores.max(axis=1, keepdims=True))
    transition = np.exp(tagger.transition.astype(np.float64))
    observed = np.eye(len(transition))[tags]
    # Forward probabilities and one-hot gold tag of each token's predecessor.
    prev_forward, prev_observed = np.zeros((2, *emission.shape))
    prev_forward[:, 0] = prev_observed[:, 0] = 1
    for (prev_start, _), (start, stop) in pairwise(tokens.steps):
        prev_slice = slice(prev_start, prev_start + stop - start)
        forward = prev_forward[prev_slice] @ transition * emission[prev_slice]
        prev_forward[start:stop] = forward / forward.sum(axis=1, keepdims=True)
        prev_observed[start:stop] = observed[prev_slice]
    weighted_backward = emission.copy()
    for (start, stop), (prev_start, _) in pairwise(reversed(tokens.steps)):
        backward = weighted_backward[start:stop] @ transition.T
        weighted_backward[
            prev_start : prev_start + stop - start
        ] *= backward / backward.sum(axis=1, keepdims=True)
    weighted_backward /= (prev_forward @ transition * weighted_backward).sum(
        axis=1, keepdims=True
    )
    return (
        observed - prev_forward @ transition * weighted_backward,
        prev_observed.T @ observed - prev_forward.T @ weighted_backward * transition,
    )


class _Tokens:
    """A tokenised batch of texts. ``features`` and ``steps`` follow the time-major ``order``."""

    def __init__(self, texts: pa.Array):
        code_points, self.offsets = flatten_code_points(texts)
        classes = _character_classes(code_points)
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[self.offsets] = True
        is_boundary = is_text_start.copy()
        is_boundary[1:-1] |= (classes[1:] | classes[:-1]) >= _MARK
        is_non_space = classes != _SPACE
        self.start = np.flatnonzero(is_boundary[:-1] & is_non_space)
        self.end = np.flatnonzero(is_boundary[1:] & is_non_space) + 1

        line_breaks = np.flatnonzero(is_text_start[:-1] | (code_points == ord("\n")))
        line_offsets = np.searchsorted(
            self.start, np.append(line_breaks, len(code_points))
        )
        line_lengths = np.diff(line_offsets[run_start_mask(line_offsets)])
        line_ids, time_steps, step_offsets = time_major_order(line_lengths)
        self.order = lengths_to_offsets(line_lengths)[line_ids] + time_steps
        self.steps = list(pairwise(step_offsets.tolist()))

        class_mask = np.bitwise_or.reduceat(classes, self.start) & (_MARK - 1)
        bin_by_length = np.searchsorted(
            _LENGTH_BINS, np.arange(_LENGTH_BINS[-1] + 1), "right"
        )
        length_bin = bin_by_length.take(self.end - self.start, mode="clip")
        first_class = classes[self.start]
        word_shape = 128 + class_mask + 8 * (first_class == _UPPER) + 16 * length_bin
        shape = np.where(
            first_class == _MARK, np.minimum(code_points[self.start], 127), word_shape
        )
        no_space_before = is_non_space[self.start - 1] & ~is_text_start[self.start]
        # Shape 0 is the padding between lines.
        positions = self.order + _CONTEXT_RADIUS * (line_ids + 1)
        padded_shapes = np.zeros(
            len(shape) + _CONTEXT_RADIUS * (len(line_lengths) + 1), np.uint32
        )
        padded_shapes[positions] = (2 * shape + no_space_before + 1)[self.order]
        context_shapes = {
            offset: padded_shapes[positions + offset]
            for offset in range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
        }
        self.features = np.empty((len(_FEATURE_TEMPLATES), len(shape)), np.uint32)
        for template_id, template in enumerate(_FEATURE_TEMPLATES):
            key = sum(
                context_shapes[offset] << np.uint32(10 * i)
                for i, offset in enumerate(template)
            )
            slot = key * np.uint32(0x9E3779B1) >> np.uint32(32 - _FEATURE_BITS)
            self.features[template_id] = slot + np.uint32(template_id << _FEATURE_BITS)

    def tags(
        self, spans: Sequence[Sequence[Span]], labels: Sequence[str]
    ) -> np.ndarray:
        """Encode spans as gold BIO tags in time-major order. If spans overlap, keep the earliest."""
        tags = np.zeros(len(self.start), np.int64)
        for (text_start, text_end), text_spans in zip(pairwise(self.offsets), spans):
            for label, start, end in sorted(text_spans, key=lambda span: span[1:]):
                token_start, token_stop = np.searchsorted(
                    self.start,
                    np.clip(
                        [text_start + start, text_start + end], text_start, text_end
                    ),
                )
                if token_start < token_stop and not tags[token_start:token_stop].any():
                    tags[token_start:token_stop] = 2 * labels.index(label) + 2
                    tags[token_start] -= 1
        # A span that crosses a line break restarts with a begin tag.
        tags = tags[self.order]
        line_start_tags = tags[: self.steps[0][1] if self.steps else 0]
        line_start_tags -= (line_start_tags > 0) & (line_start_tags % 2 == 0)
        return tags


def _character_classes(code_points: np.ndarray) -> np.ndarray:
    table = np.zeros(int(code_points.max(initial=0)) + 1, np.uint8)
    table[code_points] = 1
    for code_point in np.flatnonzero(table).tolist():
        character = chr(code_point)
        if character.isalpha():
            table[code_point] = _UPPER if character.isupper() else _LOWER
        elif character.isdigit():
            table[code_point] = _DIGIT
        else:
            table[code_point] = _SPACE if character.isspace() else _MARK
    return table[code_points]
