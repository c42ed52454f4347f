"""A skip-chain conditional random field (Sutton and McCallum, 2004) with loopy belief propagation.

Nodes have weighted features. *Chain* edges connect adjacent nodes, and *skip* edges connect distant mentions of the
same entity. Edge potentials reward matching labels, with one learned weight per edge kind. They are symmetric across
labels, so edges propagate evidence without adding bias. Arrays are indexed by label first.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from landfall.llm.fitting import Weights, softmax

_MAX_SWEEPS = 20
_CONVERGENCE_TOLERANCE = 0.02

# Messages are bounded by the edge weight, so skip edges start high to pass one mention's full evidence to the others.
_INITIAL_SKIP_WEIGHT = 12


class Edges(NamedTuple):
    """Edge endpoints as a (2, n_edges) array of node indices, with a per-edge weight multiplier."""

    ends: np.ndarray
    strength: np.ndarray


class Graph(NamedTuple):
    """A CRF graph with sparse node features and ``edges`` keyed by kind.

    Entry ``i`` assigns feature ``feature[i]`` with value ``strength[i]`` to ``node[i]``.
    """

    n_nodes: int
    node: np.ndarray
    feature: np.ndarray
    strength: np.ndarray
    edges: dict[str, Edges]


class SkipChainCrf:
    def __init__(self, n_labels: int, n_features: int):
        self.weights: Weights = {
            "features": np.zeros((n_labels, n_features), np.float32),
            "chain": np.zeros(1, np.float32),
            "skip": np.full(1, _INITIAL_SKIP_WEIGHT, np.float32),
        }

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        return softmax(self._propagate(graph)[0], axis=0)

    def gradients(self, graph: Graph, labels: np.ndarray) -> Weights:
        """Return the negative log-likelihood gradients: expected counts under the beliefs minus observed counts."""
        beliefs, messages = self._propagate(graph)
        one_hot_labels = labels == np.arange(len(beliefs))[:, None]
        errors = (softmax(beliefs, axis=0) - one_hot_labels).take(
            graph.node, axis=1
        ) * graph.strength
        n_features = self.weights["features"].shape[1]
        gradients = {
            "features": np.stack(
                [np.bincount(graph.feature, error, n_features) for error in errors]
            )
        }
        for kind, (ends, strength) in graph.edges.items():
            cavity_a, cavity_b = (
                softmax(beliefs[:, ends[side]] - messages[kind][1 - side], axis=0)
                for side in (0, 1)
            )
            gain = np.expm1(self.weights[kind] * strength)
            chance_agreement = (cavity_a * cavity_b).sum(axis=0)
            agreement = chance_agreement * (1 + gain) / (1 + chance_agreement * gain)
            gradients[kind] = (agreement - np.equal(*labels[ends])) @ strength
        return gradients

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Run belief propagation and return node log beliefs, plus log messages by edge kind and source endpoint.

        After the first sweep, only nodes whose beliefs have changed resend their messages.
        """
        scores = (
            row.take(graph.feature) * graph.strength for row in self.weights["features"]
        )
        beliefs = np.stack(
            [np.bincount(graph.node, score, graph.n_nodes) for score in scores]
        ).astype(np.float32)
        gains = {
            kind: np.expm1(self.weights[kind] * edges.strength)
            for kind, edges in graph.edges.items()
        }
        messages = {
            kind: np.zeros((2, len(beliefs), len(gain)), np.float32)
            for kind, gain in gains.items()
        }
        last_changed_sweep = np.zeros(graph.n_nodes, np.int8)
        for sweep in range(1, _MAX_SWEEPS + 1):
            for kind, (ends, _) in graph.edges.items():
                edge_messages = messages[kind]
                for side in (0, 1):
                    active_edges = np.flatnonzero(
                        last_changed_sweep.take(ends[side]) >= sweep - 1
                    )
                    sources = ends[side].take(active_edges)
                    targets = ends[1 - side].take(active_edges)
                    cavity = softmax(
                        beliefs.take(sources, axis=1)
                        - edge_messages[1 - side].take(active_edges, axis=1),
                        axis=0,
                    )
                    message = np.log(1 + cavity * gains[kind].take(active_edges))
                    # Messages are normalized relative to the first label, so its row stays zero.
                    for label, log_odds in enumerate(message[1:] - message[0], start=1):
                        delta = log_odds - edge_messages[side, label].take(active_edges)
                        edge_messages[side, label][active_edges] = log_odds
                        np.add.at(beliefs[label], targets, delta)
                        last_changed_sweep[
                            targets[np.abs(delta) > _CONVERGENCE_TOLERANCE]
                        ] = sweep
            if not (last_changed_sweep == sweep).any():
                break
        return beliefs, messages
