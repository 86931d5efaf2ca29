"""A SentencePiece model as a cascade of weighted finite-state transducers.

    text ∘ normaliser ∘ lexicon ∘ merge order ∘ byte fallback

The encoding is the cascade's shortest path in the tropical semiring, i.e. the path with the lowest
total weight. A unigram model puts its weights on the lexicon. BPE scores are ranks and cannot be
summed, so a BPE model weights pairs of pieces instead: 0 if the two remain adjacent after merging,
and infinity otherwise. Exactly one path then has finite weight: the BPE encoding (Berglund and
van der Merwe, 2023). Every automaton is vectorised over a batch of inputs stored as ragged arrays.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from newsloom.llm.batches import code_points, lengths_to_offsets, positions_in_row

SPACE_MARK = "▁"
N_CODE_POINTS = 0x110000
NO_PIECE = -1


class Trie:
    """A deterministic automaton that matches a set of strings and outputs their labels."""

    def __init__(self, labels: Mapping[str, int]):
        states, arcs = {"": 0}, []
        for string in labels:
            for end in range(1, len(string) + 1):
                if string[:end] not in states:
                    states[string[:end]] = len(states)
                    arcs.append(
                        states[string[: end - 1]] * N_CODE_POINTS + ord(string[end - 1])
                    )
        # Arc n leads to state n + 1.
        self.arcs = pd.Index(arcs, dtype=np.int64)
        self.labels = np.array(
            [labels.get(prefix, NO_PIECE) for prefix in states], np.int32
        )

    def compose(self, codes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the lattice over all inputs: the start, end and label of every match."""
        is_interior = np.ones(len(codes) + 1, bool)
        is_interior[offsets] = False
        starts = ends = np.arange(len(codes), dtype=np.int32)
        states = np.zeros(len(codes), np.int64)
        matches = [[starts[:0]] * 3]
        while len(states):
            states = self.arcs.get_indexer(states * N_CODE_POINTS + codes[ends]) + 1
            ends, labels = ends + 1, self.labels[states]
            accepting = np.flatnonzero(labels != NO_PIECE)
            matches.append([starts[accepting], ends[accepting], labels[accepting]])
            active = np.flatnonzero((states > 0) & is_interior[ends])
            starts = starts[active]
            ends = ends[active]
            states = states[active]
        return [np.concatenate(chunks) for chunks in zip(*matches)]


class Normaliser:
    """Applies longest-match rewrite rules, then marks spaces with a three-state transducer."""

    START, IN_WORD, AFTER_SPACE = range(3)

    def __init__(
        self, rules: Sequence[tuple[str, str]], add_prefix: bool, collapse_spaces: bool
    ):
        self.rules = Trie({source: i for i, (source, _) in enumerate(rules)})
        self.targets = [target for _, target in rules]
        self.trailing = " " + SPACE_MARK if collapse_spaces else ""
        # Number of space markers to emit, by state (row) and input (column: non-space, space).
        if collapse_spaces:
            self.n_marks = np.array([[add_prefix, 0], [0, 0], [1, 0]], np.uint8)
        else:
            self.n_marks = np.array(
                [[add_prefix, add_prefix + 1], [0, 1], [0, 1]], np.uint8
            )

    def compose(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised texts as a ragged array of code points."""
        if self.targets:
            texts = [self._rewritten(text) for text in texts]
        if self.trailing:
            texts = [text.lstrip(" ").rstrip(self.trailing) for text in texts]
        codes = code_points("".join(texts))
        offsets = lengths_to_offsets([len(text) for text in texts])
        is_space = codes == ord(" ")
        states = np.empty(len(codes) + 1, np.uint8)
        states[1:] = np.where(
            is_space, np.uint8(self.AFTER_SPACE), np.uint8(self.IN_WORD)
        )
        states[offsets] = self.START
        out_offsets = lengths_to_offsets(
            self.n_marks.take(2 * states[:-1] + is_space) + ~is_space
        )
        output = np.full(out_offsets[-1], ord(SPACE_MARK), np.uint32)
        non_spaces = np.flatnonzero(~is_space)
        output[out_offsets[1:][non_spaces] - 1] = codes[non_spaces]
        return output, out_offsets[offsets]

    def _rewritten(self, text: str) -> str:
        starts, ends, rule_ids = self.rules.compose(
            code_points(text), np.array([0, len(text)])
        )
        parts, cursor = [], 0
        for arc in np.lexsort([-ends, starts]):
            if starts[arc] >= cursor:
                parts += [text[cursor : starts[arc]], self.targets[rule_ids[arc]]]
                cursor = ends[arc]
        return "".join(parts) + text[cursor:]


class BpeAcceptor:
    """An acceptor of the piece sequences that BPE can produce. Its state is the last piece read.

    There are too many arcs to enumerate, so they are computed lazily and cached.
    """

    CACHE_SLOTS = 1_048_573

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        self.n_ids = len(scores)
        # Indexed by piece and merge step: the first and last symbols and the next merge's score.
        shape = self.n_ids, max(map(len, ids))
        self.lefts = np.zeros(shape, np.int32)
        self.rights = np.zeros(shape, np.int32)
        self.next_scores = np.full(shape, -np.inf, np.float32)
        self.can_form = np.zeros(self.n_ids, bool)
        piece_scores = {piece: float(scores[i]) for piece, i in ids.items()}
        for piece in ids:
            self._record_merges(piece, ids, piece_scores)
        merge_scores = {
            ids[piece[:split]] * self.n_ids + ids[piece[split:]]: score
            for piece, score in piece_scores.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self.joins = pd.Index(list(merge_scores), dtype=np.int64)
        self.join_scores = np.array([*merge_scores.values(), -np.inf], np.float32)
        self.cache = None

    def weights(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return 0 where a piece may follow the previous one, and infinity otherwise."""
        if self.cache is None:
            self.cache = np.full(self.CACHE_SLOTS, -1), np.zeros(
                self.CACHE_SLOTS, np.float32
            )
        cached_pairs, cached_weights = self.cache
        pairs = previous.astype(np.int64) * self.n_ids + pieces
        slots = pairs % self.CACHE_SLOTS
        weights = cached_weights[slots]
        misses = np.flatnonzero(cached_pairs[slots] != pairs)
        if len(misses):
            inverse, new_pairs = pd.factorize(pairs[misses])
            new_weights = np.where(
                self._stay_apart(*np.divmod(new_pairs, self.n_ids)), 0, np.inf
            )
            weights[misses] = new_weights[inverse]
            new_slots, idx = np.unique(new_pairs % self.CACHE_SLOTS, return_index=True)
            cached_pairs[new_slots], cached_weights[new_slots] = (
                new_pairs[idx],
                new_weights[idx],
            )
        return weights

    def _record_merges(
        self, piece: str, ids: Mapping[str, int], scores: Mapping[str, float]
    ):
        symbols, row = list(piece), ids[piece]
        for step in range(len(piece)):
            self.lefts[row, step], self.rights[row, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            pair_scores = [
                scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
            ]
            best_score = self.next_scores[row, step] = max(pair_scores, default=-np.inf)
            if best_score == -np.inf:
                break
            pos = pair_scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        self.can_form[row] = len(symbols) == 1

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay the merges of adjacent pieces and flag pairs with no merge across the boundary."""
        is_separate = np.ones(len(left_ids), bool)
        rows = np.flatnonzero(self.can_form[left_ids] & self.can_form[right_ids])
        left_step = right_step = np.zeros(len(rows), np.int64)
        while len(rows):
            left_idx = (left_ids[rows], left_step)
            right_idx = (right_ids[rows], right_step)
            left = self.next_scores[left_idx]
            right = self.next_scores[right_idx]
            cross_pair = (
                self.rights[left_idx].astype(np.int64) * self.n_ids
                + self.lefts[right_idx]
            )
            cross_score = self.join_scores[self.joins.get_indexer(cross_pair)]
            # Break ties in favour of the leftmost merge.
            crosses = (cross_score > left) & (cross_score >= right)
            is_separate[rows[crosses]] = False
            is_active = ~crosses & (np.maximum(left, right) > -np.inf)
            left_step = left_step + (left >= right)
            right_step = right_step + (left < right)
            rows = rows[is_active]
            left_step = left_step[is_active]
            right_step = right_step[is_active]
        return is_separate


class Lexicon:
    """Segments text into pieces weighted by `costs`. Out-of-vocabulary characters map to `unk_id`."""

    def __init__(
        self,
        ids: Mapping[str, int],
        costs: np.ndarray,
        unk_id: int,
        order: BpeAcceptor | None,
    ):
        self.trie = Trie(ids)
        self.costs = costs
        self.unknown = unk_id
        self.order = order
        bigrams = {pair for piece in ids for pair in pairwise(map(ord, piece))}
        alphabet = sorted({code for pair in bigrams for code in pair})
        self.letter_numbers = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self.letter_numbers[alphabet] = np.arange(len(alphabet)) + 1
        self.never_joined = np.ones((len(alphabet) + 1,) * 2, bool)
        for first, second in bigrams:
            self.never_joined[
                self.letter_numbers[first], self.letter_numbers[second]
            ] = False

    def cuts(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the boundaries shared by all paths, where no piece contains the character bigram."""
        chars = self.letter_numbers.take(codes, mode="clip")
        is_boundary = np.empty(len(codes) + 1, bool)
        is_boundary[1:-1] = self.never_joined.take(
            chars[:-1] * len(self.never_joined) + chars[1:]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def shortest_paths(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the best-path piece ending at each character, or `NO_PIECE` if none ends there.

        Keeping only the best arc into each position is enough. Without a merge order, later costs
        do not depend on the last piece; with one, only a single incoming arc has finite weight.
        """
        starts, ends, pieces, step_offsets = self._lattice(codes, offsets)
        distances = np.full(len(codes) + 1, np.inf)
        last_pieces, backpointers = np.zeros((2, len(codes) + 1), np.int32)
        for step, (lo, hi) in enumerate(pairwise(step_offsets)):
            start = starts[lo:hi]
            end = ends[lo:hi]
            piece = pieces[lo:hi]
            path_cost = self.costs[piece] + (distances[start] if step else 0)
            if step and self.order:
                path_cost += self.order.weights(last_pieces[start], piece)
            improved = np.flatnonzero(path_cost < distances[end])
            targets = end[improved]
            distances[targets] = path_cost[improved]
            last_pieces[targets], backpointers[targets] = (
                piece[improved],
                start[improved],
            )

        path = np.full(len(codes), NO_PIECE, np.int32)
        input_starts, pos = offsets[:-1], offsets[1:]
        while len(active := np.flatnonzero(pos > input_starts)):
            input_starts = input_starts[active]
            pos = pos[active]
            path[pos - 1], pos = last_pieces[pos], backpointers[pos]
        return path

    def _lattice(self, codes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return arc starts, ends, pieces and group offsets, grouped by start within the input."""
        starts, ends, pieces = self.trie.compose(codes, offsets)
        in_vocab = np.zeros(len(codes), bool)
        in_vocab[starts[ends - starts == 1]] = True
        oov_positions = np.flatnonzero(~in_vocab).astype(np.int32)
        starts = np.append(starts, oov_positions)
        ends = np.append(ends, oov_positions + 1)
        pieces = np.append(pieces, np.full_like(oov_positions, self.unknown))
        positions = positions_in_row(offsets)
        steps = positions.astype(np.min_scalar_type(positions.max(initial=0)))[starts]
        order = np.argsort(steps, kind="stable")
        return [
            starts[order],
            ends[order],
            pieces[order],
            lengths_to_offsets(np.bincount(steps)),
        ]
