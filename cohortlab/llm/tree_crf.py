"""A tree-structured conditional random field with exact sum-product inference and maximum-likelihood training."""

from dataclasses import dataclass

import numpy as np

from cohortlab.llm.learning import minimize


@dataclass(frozen=True)
class Forest:
    """Trees stored as each node's parent (-1 for a root) and active features. ``levels`` groups nodes by depth."""

    parents: np.ndarray
    features: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, parents: list[int], features: np.ndarray) -> "Forest":
        """Build a forest from parent indices. Nodes must be in document order, each after its parent."""
        depths = [0] * len(parents)
        for node, parent in enumerate(parents):
            depths[node] = depths[parent] + 1 if parent >= 0 else 0
        levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        return cls(np.array(parents), features, levels)


@dataclass(frozen=True)
class TreeCrf:
    """A tree CRF with emission (feature, state) and transition (parent state, child state) log-potentials."""

    emissions: np.ndarray
    transitions: np.ndarray

    def infer(self, forest: Forest) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the node marginals, the expected parent-child transition counts, and the log partition function.

        All trees are processed together, level by level: an upward pass sends messages to the roots, then a
        downward pass computes the marginals.
        """
        log_inside = sum(
            self.emissions.take(column, axis=0) for column in forest.features.T
        )
        edge_potentials = np.exp(self.transitions)
        log_scale = 0.0
        scaled_inside = np.empty_like(log_inside)
        messages = np.empty_like(log_inside)
        for level in reversed(forest.levels):
            max_scores = log_inside[level].max(axis=1, keepdims=True)
            scaled_inside[level], log_scale = (
                np.exp(log_inside[level] - max_scores),
                log_scale + max_scores.sum(),
            )
            if level is not forest.levels[0]:
                messages[level], parents = (
                    scaled_inside[level] @ edge_potentials.T,
                    forest.parents[level],
                )
                first_child_indices = np.flatnonzero(np.diff(parents, prepend=-1))
                log_inside[parents[first_child_indices]] += np.add.reduceat(
                    np.log(messages[level]), first_child_indices
                )

        root_totals = scaled_inside[forest.levels[0]].sum(axis=1, keepdims=True)
        marginals = np.empty_like(log_inside)
        transition_counts = np.zeros_like(edge_potentials)
        marginals[forest.levels[0]] = scaled_inside[forest.levels[0]] / root_totals
        for level in forest.levels[1:]:
            outside = marginals[forest.parents[level]] / messages[level]
            marginals[level] = scaled_inside[level] * (outside @ edge_potentials)
            transition_counts += edge_potentials * (outside.T @ scaled_inside[level])
        return marginals, transition_counts, log_scale + np.log(root_totals).sum()

    @classmethod
    def fit(
        cls,
        forest: Forest,
        states: np.ndarray,
        n_features: int,
        n_states: int,
        l2_penalty: float = 0.4,
    ) -> "TreeCrf":
        """Fit the potentials by maximizing the likelihood of ``states`` with a Gaussian prior (L2 regularization)."""
        active_features, feature_indices = np.unique(
            forest.features, return_inverse=True
        )
        forest = Forest(
            forest.parents,
            np.asfortranarray(feature_indices.reshape(forest.features.shape)),
            forest.levels,
        )

        def compute_sufficient_stats(
            marginals: np.ndarray, transition_counts: np.ndarray
        ) -> np.ndarray:
            state_probs = np.ascontiguousarray(marginals.T)
            emission_counts = [
                sum(
                    np.bincount(column, probs, len(active_features))
                    for column in forest.features.T
                )
                for probs in state_probs
            ]
            return np.vstack(
                [np.column_stack(emission_counts), transition_counts]
            ).ravel()

        one_hot = np.eye(n_states)[states]
        has_parent = forest.parents >= 0
        observed = compute_sufficient_stats(
            one_hot, one_hot[forest.parents[has_parent]].T @ one_hot[has_parent]
        )

        def unpack(weights: np.ndarray) -> "TreeCrf":
            return cls(*np.split(weights.reshape(-1, n_states), [len(active_features)]))

        def loss_and_gradient(weights: np.ndarray):
            marginals, transition_counts, log_partition = unpack(weights).infer(forest)
            loss = (
                log_partition - weights @ observed + l2_penalty * weights @ weights / 2
            )
            return (
                loss,
                compute_sufficient_stats(marginals, transition_counts)
                - observed
                + l2_penalty * weights,
            )

        fitted = unpack(
            minimize(loss_and_gradient, np.zeros(len(observed)), tolerance=1e-4)
        )
        emissions = np.zeros((n_features, n_states))
        emissions[active_features] = fitted.emissions
        return cls(emissions, fitted.transitions)
