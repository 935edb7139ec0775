"""Inverted index for exact top-k dot product search with block-max pruning.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011.
"""

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Index of sparse vectors with positive weights; vector ``v`` is ``offsets[v]:offsets[v + 1]``.

    Each term's posting list is split into blocks by vector id, and the maximum weight of each block
    is stored. Pruning is more effective when adjacent vectors are similar.
    """

    def __init__(
        self,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
        block_size: int = 64,
    ):
        vector_ids = parent_indices(offsets)
        self._block_size = block_size
        self._block_count = (len(offsets) - 1) // block_size + 1
        cells = terms * self._block_count + vector_ids // block_size
        order = np.argsort(cells, kind="stable")
        self._places = vector_ids[order] % block_size
        self._weights = weights[order]
        self._bounds = lengths_to_offsets(
            np.bincount(cells, minlength=term_count * self._block_count)
        )
        self._maxima = np.zeros((term_count, self._block_count))
        np.maximum.at(self._maxima.reshape(-1), cells, weights)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and scores of the top ``k`` vectors with a positive dot product.

        Ties go to the lower id. Blocks are scored in growing batches, in descending order of their
        upper bounds, until no remaining block can reach the current k-th best score.
        """
        upper_bounds = weights @ self._maxima[terms]
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        ids = np.empty(0, int)
        scores = np.empty(0)
        batch_size = 4
        while len(pending):
            batch_ids, batch_scores = self._products(
                terms, weights, pending[:batch_size]
            )
            mask = batch_scores >= scores[-1] if len(ids) == k else batch_scores > 0
            ids = np.append(ids, batch_ids[mask])
            scores = np.append(scores, batch_scores[mask])
            top = np.lexsort((ids, -scores))[:k]
            ids = ids[top]
            scores = scores[top]
            pending = pending[batch_size:]
            batch_size = batch_size * 4
            if len(ids) == k:
                pending = pending[
                    upper_bounds[pending] >= scores[-1] - _ROUNDING_TOLERANCE
                ]
        return ids, scores

    def _products(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector ids in the given blocks and their dot products with the query."""
        cells = (blocks[:, None] + terms * self._block_count).ravel()
        lengths = self._bounds[cells + 1] - self._bounds[cells]
        postings = concat_ranges(self._bounds[cells], lengths)
        block_idx, term_idx = np.divmod(
            np.repeat(np.arange(len(cells)), lengths), len(terms)
        )
        ids = (blocks[:, None] * self._block_size + np.arange(self._block_size)).ravel()
        score_idx = block_idx * self._block_size + self._places[postings]
        return ids, np.bincount(
            score_idx, weights[term_idx] * self._weights[postings], len(ids)
        )
