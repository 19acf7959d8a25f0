"""A linear-chain conditional random field with two labels, 0 and 1."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True, eq=False)
class ChainCrf:
    """A binary linear-chain CRF.

    The score of a label sequence sums the emission score ``features @ weights`` at each position labelled 1 and the
    transition score ``transitions[a, b]`` wherever label ``b`` follows label ``a``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi-decoded labels of each sequence delimited by ``offsets``. Ties resolve to 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        scores = (features @ self.weights).tolist()
        labels = [False] * len(scores)
        for start, end in pairwise(offsets.tolist()):
            if start == end:
                continue
            best_0 = 0.0
            best_1 = scores[start]
            backpointers = []
            for score in scores[start + 1 : end]:
                backpointers.append(
                    (
                        best_1 + trans_10 > best_0 + trans_00,
                        best_1 + trans_11 > best_0 + trans_01,
                    )
                )
                best_0, best_1 = (
                    max(best_0 + trans_00, best_1 + trans_10),
                    max(best_0 + trans_01, best_1 + trans_11) + score,
                )
            labels[end - 1] = best_1 > best_0
            for position in reversed(range(start, end - 1)):
                labels[position] = backpointers.pop()[labels[position + 1]]
        return np.array(labels, bool)

    def fitted(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float = 0.1,
        num_iterations: int = 150,
    ) -> "ChainCrf":
        """Fit a new model to equal-length labelled sequences by maximum a posteriori (MAP) estimation.

        The prior is a Gaussian centred on this model's parameters. ``features`` has the shape
        (sequences, positions, features). The optimizer is resilient backpropagation (Rprop).
        """
        prior = np.append(self.weights, self.transitions)
        transition_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        observed_counts = np.append(
            features[labels == 1].sum(axis=0), transition_counts
        )
        model = self
        parameters = prior
        step_sizes = np.full(len(prior), 0.1)
        last_signs = 0
        for _ in range(num_iterations):
            signs = np.sign(
                observed_counts
                - model.expected_counts(features)
                - l2_penalty * (parameters - prior)
            )
            step_sizes = np.minimum(
                step_sizes * np.where(signs * last_signs < 0, 0.5, 1.2), 1.0
            )
            last_signs = np.where(signs * last_signs < 0, 0, signs)
            parameters = parameters + last_signs * step_sizes
            model = ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))
        return model

    def expected_counts(self, features: np.ndarray) -> np.ndarray:
        """Compute the expected feature sums for label 1, then the four transition counts, using forward-backward."""
        scores = (features @ self.weights).T
        emissions = np.exp(
            np.stack([np.minimum(-scores, 0), np.minimum(scores, 0)], axis=1)
        )
        transition_potentials = np.exp(self.transitions)
        forward = emissions.copy()
        backward = emissions.copy()
        for position in range(1, len(scores)):
            forward[position] *= transition_potentials.T @ _normalised(
                forward[position - 1], 0
            )
            backward[-position - 1] *= transition_potentials @ _normalised(
                backward[-position], 0
            )
        pair_marginals = _normalised(
            forward[:-1, :, None]
            * transition_potentials[:, :, None]
            * backward[1:, None],
            (1, 2),
        )
        positive_marginals = np.concatenate(
            [pair_marginals[:, 1].sum(axis=1), pair_marginals[-1:, :, 1].sum(axis=1)]
        )
        return np.append(
            np.tensordot(positive_marginals.T, features, 2),
            pair_marginals.sum(axis=(0, 3)),
        )


def _normalised(weights: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
