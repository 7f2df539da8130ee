"""Language identification with a byte-level bidirectional GRU.

Each text is split into byte windows, which are processed forwards and backwards. The two hidden
states at a position give its language probabilities, and these are averaged over all letters to
score a document. Windowing lets a task batch hundreds of sequences at once, and keeps memory
bounded regardless of text length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelake.llm.adam import AdamOptimizer, softmax
from farelake.llm.arrays import (
    to_byte_buffers,
    list_array,
    counts_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
    struct_array,
)
from farelake.llm.tasks import broadcast, chunked_udf
from farelake.llm.training import sample_labelled_texts
from farelake.llm.words import ALPHABETIC

UNDETERMINED = "und"
SAMPLE_BYTES = 4 * 2**20

_WINDOW_BYTES = 64
_WINDOWS_PER_BATCH = 512
_TRAINING_BATCH_SIZE = 96
_LEARNING_RATE = 0.03
_PAD_SYMBOL = 256
_NUM_SYMBOLS = 257
_IS_LETTER = np.array([*ALPHABETIC, False], np.float32)
_KEEP, _RESET, _PROPOSE = range(3)


class Weights(NamedTuple):
    """Network parameters, or their gradients."""

    inputs: np.ndarray  # shape: (gate, direction * symbol, unit)
    recurrent: np.ndarray  # shape: (gate, direction, unit, unit)
    readout: np.ndarray  # shape: (direction, language, unit)
    bias: np.ndarray  # shape: (language,)


class LanguageModel(NamedTuple):
    """Trained weights and the language label for each output class."""

    languages: list[str]
    weights: Weights


class _StepCache(NamedTuple):
    """Activations of one time step in both directions, cached for backpropagation."""

    rows: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


class _TextWindows:
    """Texts split into byte windows. No window spans two texts, so predictions are independent."""

    def __init__(self, texts: pa.Array):
        self._data, self.bounds = to_byte_buffers(pc.ascii_lower(texts))
        window_counts = -(-np.diff(self.bounds) // _WINDOW_BYTES)
        self.offsets = counts_to_offsets(window_counts)
        self.texts = offsets_to_row_indices(self.offsets)
        self._starts = (
            self.bounds[self.texts]
            + concat_ranges(0 * window_counts, window_counts) * _WINDOW_BYTES
        )

    def symbols(self, window_indices: slice | np.ndarray) -> np.ndarray:
        """Return the selected windows as a (position, window) matrix, padded at each text's end."""
        byte_indices = self._starts[window_indices] + np.arange(_WINDOW_BYTES)[:, None]
        in_bounds = byte_indices < self.bounds[self.texts[window_indices] + 1]
        return np.where(
            in_bounds, self._data.take(byte_indices, mode="clip"), np.int64(_PAD_SYMBOL)
        )

    def batches(self) -> Iterator[np.ndarray]:
        """Yield the symbols of all windows in bounded batches. Always yields at least one batch."""
        for start in range(0, max(len(self.texts), 1), _WINDOWS_PER_BATCH):
            yield self.symbols(slice(start, start + _WINDOWS_PER_BATCH))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def _steps(weights: Weights, symbols: np.ndarray) -> Iterator[_StepCache]:
    """Yield each GRU time step for both directions; the backward one starts at the window's end."""
    state = np.zeros(
        (2, symbols.shape[1], weights.inputs.shape[-1]), weights.inputs.dtype
    )
    for input_ids in np.stack([symbols, symbols[::-1] + _NUM_SYMBOLS], axis=1):
        input_proj = weights.inputs.take(input_ids, axis=1)
        hidden_proj = state @ weights.recurrent
        gates = _sigmoid(input_proj[:_PROPOSE] + hidden_proj[:_PROPOSE])
        candidate = np.tanh(
            input_proj[_PROPOSE] + gates[_RESET] * hidden_proj[_PROPOSE]
        )
        prev_state = state
        state = candidate + gates[_KEEP] * (state - candidate)
        yield _StepCache(
            input_ids, prev_state, gates, hidden_proj[_PROPOSE], candidate, state
        )


def _align_states(states: list[np.ndarray]) -> np.ndarray:
    """Align both directions' hidden states by position, as (direction, position * window, unit)."""
    ordered_states = [state[0] for state in states] + [
        state[1] for state in reversed(states)
    ]
    return np.concatenate(ordered_states).reshape(2, -1, states[0].shape[-1])


def _output_layer(weights: Weights, states: np.ndarray) -> np.ndarray:
    forward_logits, backward_logits = weights.readout @ states.mT
    return softmax(forward_logits + backward_logits + weights.bias[:, None], axis=0)


def position_probabilities(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return probabilities with shape (language, position, window)."""
    states = _align_states([step.state for step in _steps(weights, symbols)])
    return _output_layer(weights, states).reshape(len(weights.bias), *symbols.shape)


def compute_gradients(
    weights: Weights, symbols: np.ndarray, targets: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy over letters by backpropagation through time."""
    steps = list(_steps(weights, symbols))
    states = _align_states([step.state for step in steps])
    grad_logits = _output_layer(weights, states)
    grad_logits[np.tile(targets, len(symbols)), np.arange(symbols.size)] -= 1
    letter_mask = _IS_LETTER[symbols].ravel()
    grad_logits *= letter_mask / max(letter_mask.sum(), 1)

    grad_outputs = (grad_logits.T @ weights.readout).reshape(2, *symbols.shape, -1)
    grad_outputs = np.stack([grad_outputs[0], grad_outputs[1, ::-1]], axis=1)
    grad_input_projs = []
    grad_recurrent = np.zeros_like(weights.recurrent)
    grad_state = 0
    for step, grad_output in zip(reversed(steps), grad_outputs[::-1]):
        update_gate, reset_gate = step.gates
        grad_state = grad_state + grad_output
        grad_candidate = grad_state * (1 - update_gate) * (1 - step.proposal**2)
        grad_update = (
            grad_state * (step.before - step.proposal) * update_gate * (1 - update_gate)
        )
        grad_reset = grad_candidate * step.recalled * reset_gate * (1 - reset_gate)
        grad_input_projs.append(np.stack([grad_update, grad_reset, grad_candidate]))
        grad_hidden_proj = np.stack(
            [grad_update, grad_reset, grad_candidate * reset_gate]
        )
        grad_recurrent += step.before.mT @ grad_hidden_proj
        grad_state = grad_state * update_gate + (
            grad_hidden_proj @ weights.recurrent.mT
        ).sum(axis=0)

    flat_indices = np.arange(weights.inputs.size).reshape(weights.inputs.shape)
    lookup_indices = np.ravel(
        [flat_indices.take(step.rows, axis=1) for step in reversed(steps)]
    )
    grad_inputs = np.bincount(
        lookup_indices, np.ravel(grad_input_projs), flat_indices.size
    ).reshape(flat_indices.shape)
    return Weights(
        grad_inputs, grad_recurrent, grad_logits @ states, grad_logits.sum(axis=1)
    )


def init_weights(
    num_languages: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Return small random weights. Padding saturates the update gate, so it preserves the state."""
    shapes = (
        (3, 2 * _NUM_SYMBOLS, hidden_size),
        (3, 2, hidden_size, hidden_size),
        (2, num_languages, hidden_size),
        (num_languages,),
    )
    weights = Weights(
        *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
    )
    weights.inputs[_KEEP, _PAD_SYMBOL::_NUM_SYMBOLS] = 1000
    return weights


def train(
    documents_df: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    hidden_size: int = 8,
    steps: int = 250,
) -> LanguageModel:
    """Train a model to predict `lang` from `text` on a balanced sample of at most `sample_bytes`.

    `hidden_size` is per direction; increase it and `steps` for dozens of languages. Rows with a
    null id or language are ignored. With no training examples, the model only predicts `und`.
    """
    labels_df = documents_df.select("doc_id", col("lang").alias("label"))
    sample = sample_labelled_texts(documents_df, labels_df, sample_bytes).filter(
        pc.field("text") != ""
    )
    languages, targets = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(0)
    if not len(languages):
        return LanguageModel([UNDETERMINED], init_weights(1, hidden_size, rng))

    weights = init_weights(len(languages), hidden_size, rng)
    windows = _TextWindows(sample["text"].combine_chunks())
    targets = targets[windows.texts]
    sampling_probs = 1 / np.bincount(targets)[targets] / len(languages)
    optimizers = [AdamOptimizer() for _ in weights]
    batches = rng.choice(len(targets), (steps, _TRAINING_BATCH_SIZE), p=sampling_probs)
    for step, batch in enumerate(batches):
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / steps))
        gradients = compute_gradients(weights, windows.symbols(batch), targets[batch])
        for weight, optimizer, gradient in zip(weights, optimizers, gradients):
            weight -= learning_rate * optimizer.direction(gradient)
    return LanguageModel(list(languages), weights)


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    windows = _TextWindows(texts)
    window_totals = [
        np.einsum(
            "lpw,pw->wl",
            position_probabilities(model.weights, symbols),
            _IS_LETTER[symbols],
        )
        for symbols in windows.batches()
    ]
    totals = row_sums(np.concatenate(window_totals), windows.offsets, np.float64)
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    predictions = pc.if_else(
        has_letter, pa.array(model.languages).take(totals.argmax(1)), UNDETERMINED
    )
    scores = np.round(totals.max(1) / np.maximum(totals.sum(1), 1e-9), 5)
    return struct_array(
        lang_pred=predictions,
        score=pc.if_else(pc.equal(predictions, UNDETERMINED), 0.0, scores),
    )


def identify_languages(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, predicted language `lang_pred` and confidence `score`.

    A text that is null or has no letters is `und` with a score of 0. `text` is the only feature.
    """
    broadcast_model = broadcast(model)
    return_type = "lang_pred string, score double"
    predict_udf = chunked_udf(
        lambda texts: _predict_languages(broadcast_model.value, texts), return_type
    )
    return documents_df.select("doc_id", predict_udf("text").alias("best")).select(
        "doc_id", "best.*"
    )


def _predict_language_runs(model: LanguageModel, texts: pa.Array) -> pa.Array:
    windows = _TextWindows(texts)
    labels = np.concatenate(
        [
            position_probabilities(model.weights, symbols)
            .argmax(0)
            .T[symbols.T != _PAD_SYMBOL]
            for symbols in windows.batches()
        ]
    )
    text_starts = np.repeat(windows.bounds[:-1], np.diff(windows.bounds))
    run_bounds = run_offsets(text_starts, labels)
    run_starts = run_bounds[:-1]
    runs = struct_array(
        start=run_starts - text_starts[run_starts],
        end=run_bounds[1:] - text_starts[run_starts],
        lang=pa.array(model.languages).take(labels[run_starts]),
    )
    return list_array(runs, np.searchsorted(run_starts, windows.bounds))


def label_positions(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id` and `runs`, the byte ranges that share a predicted language.

    Run boundaries show where a multilingual text switches language. Null or empty text has no runs.
    """
    broadcast_model = broadcast(model)
    return_type = "array<struct<start: long, end: long, lang: string>>"
    runs_udf = chunked_udf(
        lambda texts: _predict_language_runs(broadcast_model.value, texts), return_type
    )
    return documents_df.select("doc_id", runs_udf("text").alias("runs"))
