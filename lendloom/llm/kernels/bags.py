"""Noisy-OR loss and gradient for labelled bags of sentences, computed per block of bags."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendloom.llm.kernels.arrays import lengths_to_offsets

# Plain NumPy arrays, so executors can cache blocks without having this package installed.
Block = tuple[np.ndarray, ...]


def make_block(bags: pa.Table) -> Block:
    """Convert bags to flat arrays that are reused across training iterations."""
    is_toxic, sizes, sample_weights = (
        bags[c].to_numpy() for c in ("is_toxic", "n_sentences", "share")
    )
    cue_idx = pc.list_flatten(bags["cues"]).to_numpy()
    cue_bag_idx = pc.list_parent_indices(bags["cues"]).to_numpy()
    positions = (
        lengths_to_offsets(sizes)[cue_bag_idx]
        + pc.list_flatten(bags["sentences"]).to_numpy()
    )
    _, first_idx, sentence_idx = np.unique(
        positions, return_index=True, return_inverse=True
    )
    bag_idx = cue_bag_idx[first_idx]
    return (
        is_toxic,
        sample_weights,
        cue_idx,
        sentence_idx,
        bag_idx,
        sizes - np.bincount(bag_idx, minlength=len(sizes)),
    )


def pack_block(bags: pa.Table) -> pa.Table:
    """Serialize one ``block`` of bags into a single row, sorted to keep sums deterministic."""
    block = make_block(bags.sort_by("place"))
    return pa.table({"block": bags["block"][:1], "bags": [pickle.dumps(block)]})


def unpack_block(row: tuple[int, bytes]) -> tuple[int, Block]:
    return row[0], pickle.loads(row[1])


def block_loss(intercepts: np.ndarray, weights: np.ndarray, block: Block) -> np.ndarray:
    """Return the loss followed by its gradient with respect to the bias, leak and cue weights."""
    is_toxic, sample_weights, cue_idx, sentence_idx, bag_idx, n_without_cues = block
    logits = intercepts[0] + np.bincount(sentence_idx, weights[cue_idx], len(bag_idx))
    hazards, (base_hazard, leak_hazard) = np.logaddexp(0, logits), np.logaddexp(
        0, intercepts
    )
    total_hazard = np.maximum(
        leak_hazard
        + n_without_cues * base_hazard
        + np.bincount(bag_idx, hazards, len(sample_weights)),
        1e-12,
    )
    toxic_prob = -np.expm1(-total_hazard)
    loss = (
        sample_weights * np.where(is_toxic, -np.log(toxic_prob), total_hazard)
    ).sum()
    grad_total = sample_weights * np.where(is_toxic, 1 - 1 / toxic_prob, 1.0)
    grad_logits = grad_total[bag_idx] * -np.expm1(-hazards)
    grad_bias = grad_logits.sum() - (grad_total * n_without_cues).sum() * np.expm1(
        -base_hazard
    )
    grad_leak = -grad_total.sum() * np.expm1(-leak_hazard)
    grad_weights = np.bincount(cue_idx, grad_logits[sentence_idx], len(weights))
    return np.concatenate([[loss, grad_bias, grad_leak], grad_weights])
