"""A hidden Markov model over symbol sequences, trained with distributed Baum-Welch.

The recursions are scaled at every step to avoid underflow on long sequences (Rabiner, "A Tutorial
on Hidden Markov Models", 1989). Within each task they are vectorized across sequences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bidloom.llm.words import to_byte_buffer, split_by_size, lengths_to_offsets

# Each sequence is stored as a single binary value of symbols with this dtype.
SYMBOL_DTYPE = np.dtype("<u2")

# Forward probabilities for about this many symbols are held in memory for the backward pass.
_SYMBOLS_PER_BATCH = 400_000

# Emission pseudocounts per state, distributed according to the corpus symbol frequencies.
_EMISSION_PRIOR = 1000
_TRANSITION_PRIOR = 0.1


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial, transition and emission probabilities of a hidden Markov model.

    Indexed as ``start[state]``, ``moves[state, next_state]`` and ``emissions[symbol, state]``.
    """

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, sequences: pa.Array) -> np.ndarray:
        """Return each sequence's exact log10 likelihood, marginalized over all state paths."""
        order = _argsort_by_length_desc(sequences)
        symbols, steps = _to_time_major(sequences.take(order))
        ones = np.ones(len(self.start))
        log_likelihoods = np.zeros(len(order))
        predicted = self.start[None, :]
        for start, end in steps:
            forward = predicted[: end - start] * self.emissions.take(
                symbols[start:end], axis=0
            )
            scales = forward @ ones
            log_likelihoods[: end - start] += np.log10(scales)
            predicted = (forward @ self.moves) / scales[:, None]
        return log_likelihoods[order.argsort()]

    def expected_counts(self, sequences: pa.Array) -> np.ndarray:
        """Return the expected start, transition and emission counts (E-step), stacked vertically.

        The sequences must be sorted by descending length.
        """
        symbols, steps = _to_time_major(sequences)
        transitions = self.moves.astype(np.float32)
        # Only the ratios between states matter, and these fit in single precision.
        scaled_emissions = self.emissions / self.emissions.max(axis=1, keepdims=True)
        evidence = scaled_emissions.astype(np.float32).take(symbols, axis=0)
        occupancy = np.empty_like(evidence)
        ones = np.ones_like(transitions)

        predicted = self.start.astype(np.float32)[None, :]
        for start, end in steps:
            forward = occupancy[start:end]
            step_evidence = evidence[start:end]
            np.multiply(predicted[: end - start], step_evidence, out=forward)
            scales = forward @ ones
            forward /= scales
            step_evidence /= scales
            predicted = forward @ transitions

        transition_weights = np.zeros(transitions.shape)
        for (start, end), (prev_start, _) in pairwise(reversed(steps)):
            step_evidence = evidence[start:end]
            prev_step = slice(prev_start, prev_start + end - start)
            transition_weights += occupancy[prev_step].T @ step_evidence
            backward = step_evidence @ transitions.T
            occupancy[prev_step] *= backward
            evidence[prev_step] *= backward

        symbols = symbols.astype(np.intp)
        emission_counts = [
            np.bincount(symbols, weights, len(self.emissions))
            for weights in occupancy.T
        ]
        start_counts = occupancy[: len(sequences)].sum(axis=0, dtype=np.float64)
        return np.vstack(
            [
                start_counts,
                transition_weights * self.moves,
                np.transpose(emission_counts),
            ]
        )


def train_hmm(
    sequences: DataFrame,
    frequencies: np.ndarray,
    num_states: int,
    iterations: int,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Fit a model to the non-empty sequences in ``symbols``, with a full scan per iteration.

    ``frequencies`` holds the symbols' relative corpus frequencies, which must be positive.
    Emissions are initialized as random perturbations of these, and self-transition probabilities
    start high, so states converge to languages and topics within a few iterations. Each task emits
    only one table of counts, the size of the model.
    """
    perturbed = frequencies[:, None] * np.random.default_rng(seed).gamma(
        2, size=(len(frequencies), num_states)
    )
    model = HiddenMarkovModel(
        start=np.full(num_states, 1 / num_states),
        moves=0.98 * np.eye(num_states) + 0.02 / num_states,
        emissions=perturbed / perturbed.sum(axis=0),
    )
    for _ in range(iterations):
        start_counts, transition_counts, emission_counts = np.split(
            _corpus_counts(sequences, model), [1, 1 + num_states]
        )
        model = HiddenMarkovModel(
            start=_normalize_counts(start_counts[0] + _TRANSITION_PRIOR, axis=0),
            moves=_normalize_counts(transition_counts + _TRANSITION_PRIOR, axis=1),
            emissions=_normalize_counts(
                emission_counts + _EMISSION_PRIOR * frequencies[:, None], axis=0
            ),
        )
    return model


def _corpus_counts(sequences: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    num_symbols, num_states = model.emissions.shape
    state_columns = [f"state_{state}" for state in range(num_states)]
    shape = (1 + num_states + num_symbols, num_states)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            sorted_sequences = batch["symbols"].take(
                _argsort_by_length_desc(batch["symbols"])
            )
            for start, end in split_by_size(
                _lengths(sorted_sequences), _SYMBOLS_PER_BATCH
            ):
                counts += model.expected_counts(sorted_sequences[start:end])
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], names=["parameter", *state_columns]
        )

    schema = ", ".join(
        ["parameter long", *(f"{name} double" for name in state_columns)]
    )
    partial_counts = sequences.select("symbols").mapInArrow(count_partition, schema)
    totals = partial_counts.groupBy("parameter").sum(*state_columns).toArrow()
    counts = np.zeros(shape)
    counts[totals["parameter"].to_numpy()] = np.column_stack(totals.columns[1:])
    return counts


def _normalize_counts(counts: np.ndarray, axis: int) -> np.ndarray:
    return counts / counts.sum(axis=axis, keepdims=True)


def _lengths(sequences: pa.Array) -> np.ndarray:
    return pc.binary_length(sequences).to_numpy() // SYMBOL_DTYPE.itemsize


def _argsort_by_length_desc(sequences: pa.Array) -> np.ndarray:
    return (-_lengths(sequences)).argsort(kind="stable")


def _to_time_major(sequences: pa.Array) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the symbols in time-major order and the ``(start, end)`` offsets of each time step.

    With sequences sorted longest first, those active at a step are a prefix of the previous step's.
    """
    data, offsets = to_byte_buffer(sequences)
    symbols = data.view(SYMBOL_DTYPE)
    offsets = offsets // SYMBOL_DTYPE.itemsize
    num_finished = np.bincount(np.diff(offsets)).cumsum()[:-1]
    step_offsets = lengths_to_offsets(len(sequences) - num_finished)
    reordered = np.empty_like(symbols)
    for sequence_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
        reordered[step_offsets[: end - start] + sequence_idx] = symbols[start:end]
    return reordered, list(pairwise(step_offsets.tolist()))
