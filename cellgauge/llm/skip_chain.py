"""A conditional random field whose graph links neighbours and distant similar items."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _spread(values: np.ndarray) -> np.ndarray:
    """Logarithms shifted so that each row's exponentials add up to one."""
    top = values.max(axis=1, keepdims=True)
    return values - top - np.log(np.exp(values - top).sum(axis=1, keepdims=True))


@dataclass
class SkipChainField:
    """Potentials of labels: ``unary`` by feature, ``chain`` between neighbours, ``skip`` between similar items.

    Items have an array of feature numbers each, all of one length.  Edges are pairs of item numbers
    with the kind 0 (neighbours) or 1 (similar items).
    """

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, features: np.ndarray, edges: np.ndarray, kinds: np.ndarray, rounds: int = 12) -> np.ndarray:
        """Probabilities of each item's labels, by loopy belief propagation.

        Messages pass along all edges at once and are damped by half.  Any number of separate graphs
        can be given together; they don't influence each other.
        """
        own = self.unary[features].sum(axis=1)
        if not len(edges):
            return np.exp(_spread(own))
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        back = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
        potential = np.stack([self.chain, self.skip])[np.concatenate([kinds, kinds])]
        messages = np.zeros((len(source), own.shape[1]))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[back])[:, :, None] + potential
            top = sent.max(axis=1)
            new = _spread(top + np.log(np.exp(sent - top[:, None, :]).sum(axis=1)))
            messages = 0.5 * messages + 0.5 * new
        np.add.at(own, target, messages)
        return np.exp(_spread(own))


def fit_field(features: np.ndarray, labels: np.ndarray, edges: np.ndarray, kinds: np.ndarray,
              n_features: int, n_labels: int, steps: int = 400, smoothing: float = 1e-3) -> SkipChainField:
    """Fit the potentials by pseudo-likelihood: each item's label given those of its linked items.

    Each item is learnt twice, once with its features hidden, so that links have to tell what they can.
    """
    shape = (n_features, n_labels)
    unary, pair = np.zeros(shape), np.zeros((2, n_labels, n_labels))
    if not len(labels):
        return SkipChainField(unary, *pair)
    near = np.zeros((2, len(labels), n_labels))
    both, twice = np.concatenate([edges, edges[:, ::-1]]), np.concatenate([kinds, kinds])
    np.add.at(near, (twice, both[:, 1], labels[both[:, 0]]), 1)
    truth = np.eye(n_labels)[labels]
    linked = near.sum(axis=(0, 2)) > 0
    moments = [np.zeros_like(unary), np.zeros_like(pair)]
    for _ in range(steps):
        around = near[0] @ pair[0] + near[1] @ pair[1]
        seen = truth - np.exp(_spread(unary[features].sum(axis=1) + around))
        hidden = (truth - np.exp(_spread(around))) * linked[:, None]
        slope = np.zeros(shape)
        np.add.at(slope, features.ravel(), np.repeat(seen, features.shape[1], axis=0))
        slopes = [slope / len(labels) - smoothing * unary,
                  np.stack([n.T @ (seen + hidden) for n in near]) / len(labels) - smoothing * pair]
        slopes[1] = (slopes[1] + slopes[1].transpose(0, 2, 1)) / 2
        for value, slope, moment in zip((unary, pair), slopes, moments):
            moment[...] = 0.95 * moment + 0.05 * slope**2
            value += 0.1 * slope / (np.sqrt(moment) + 1e-4)
    return SkipChainField(unary, *pair)
