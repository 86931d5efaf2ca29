"""Aggregate the category votes of each article's terms within a single task."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.functions.vectors import as_lists


@dataclass(frozen=True)
class VoteTable:
    """A sparse term-by-category vote matrix in CSR layout.

    Term `i` has `votes[starts[i] : starts[i + 1]]` for the `categories` at the same indices.
    """

    terms: pa.Array
    starts: np.ndarray
    categories: pa.DictionaryArray
    votes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "VoteTable":
        """Build from a table of distinct `term`s, each with a `votes` list of `(category, vote)`."""
        lists = table["votes"].combine_chunks()
        categories, votes = lists.flatten().flatten()
        terms = table["term"].combine_chunks()
        return cls(
            terms,
            _list_offsets(lists),
            categories.dictionary_encode(),
            votes.to_numpy(),
        )

    def divide(self, terms: pa.Array) -> pa.Array:
        """Split each term list into table indices (`numbers`) and unmatched terms (`others`)."""
        flat_terms = terms.flatten()
        term_ids = pc.index_in(flat_terms, self.terms).fill_null(-1).to_numpy()
        row_indices = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
        fields = [
            as_lists(
                np.bincount(row_indices[mask], minlength=len(terms)),
                pc.filter(values, mask),
            )
            for values, mask in ((term_ids, term_ids >= 0), (flat_terms, term_ids < 0))
        ]
        return pa.StructArray.from_arrays(fields, ["numbers", "others"])

    def winners(self, term_ids: pa.Array, extra_votes: pa.Array) -> pa.Array:
        """Return the category with the most votes for each article, or null if it has no votes.

        `term_ids` holds each article's indices into this table, and `extra_votes` holds its votes
        from outside the table. Ties resolve to the category that sorts first.
        """
        extra_names, extra_weights = extra_votes.flatten().flatten()
        names = (
            pa.concat_arrays([self.categories.dictionary, extra_names]).unique().sort()
        )
        codes = pc.index_in(self.categories.dictionary, names).take(
            self.categories.indices
        )
        codes = codes.to_numpy()
        extra_codes = pc.index_in(extra_names, names).to_numpy()
        flat_ids = term_ids.flatten().to_numpy()
        extra_weights = extra_weights.to_numpy()
        totals = np.zeros(len(names), np.int64)
        predictions = []
        for term_span, extra_span in zip(
            pairwise(_list_offsets(term_ids)), pairwise(_list_offsets(extra_votes))
        ):
            terms, counts = np.unique(flat_ids[slice(*term_span)], return_counts=True)
            ends = self.starts[terms + 1]
            sizes = ends - self.starts[terms]
            indices = np.arange(sizes.sum()) + np.repeat(ends - sizes.cumsum(), sizes)
            candidates = np.concatenate(
                [codes[indices], extra_codes[slice(*extra_span)]], dtype=np.intp
            )
            votes = self.votes[indices] * np.repeat(counts, sizes)
            np.add.at(
                totals,
                candidates,
                np.concatenate([votes, extra_weights[slice(*extra_span)]]),
            )
            scores = totals[candidates]
            predictions.append(
                candidates[scores == scores.max()].min() if len(candidates) else None
            )
            totals[candidates] = 0
        return names.take(pa.array(predictions, pa.int64()))


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
