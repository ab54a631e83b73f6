"""A bidirectional LSTM in NumPy that tells the blocks of an article from the furniture around it.

A block is the sum of the vectors of its tag path, the mean of the vectors of its hashed words, and a few measures.
The blocks of a page are read in both directions, so each is judged in the light of the whole page.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from jobloom.llm.batches import sizes_to_offsets, sizes_to_run_ids
from jobloom.llm.fitting import Adam, sigmoid
from jobloom.llm.html_blocks import Block
from jobloom.llm.lstm import BidirectionalPass
from jobloom.llm.words import SPLIT_AT_PUNCTUATION, hash_words

HASH_BUCKETS = 2**20
PATH_SIZE = 16
WORD_SIZE = 4
MEASURES = 11
BLOCK_SIZE = 32
STATE_SIZE = 16


class Pages(NamedTuple):
    """The blocks of several pages end to end. `path` and `words` have a row of block numbers and one of buckets."""

    lengths: np.ndarray
    path: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray
    measures: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[list[Block]]) -> "Pages":
        blocks = [block for page in pages for block in page]
        hashed = {
            path: _hash_path_tokens(path) for path in {block.path for block in blocks}
        }
        tokens = [
            (at, token % HASH_BUCKETS)
            for at, block in enumerate(blocks)
            for token in hashed[block.path]
        ]
        path = np.array(tokens, np.int64).reshape(-1, 2).T
        hashes, counts = hash_words(
            pa.array([block.text for block in blocks], pa.string()),
            SPLIT_AT_PUNCTUATION,
        )
        words = np.array(
            [sizes_to_run_ids(counts), hashes.view(np.int64) % HASH_BUCKETS]
        )
        measures = np.array(
            [row for page in pages for row in _extract_block_features(page)], np.float32
        ).reshape(-1, MEASURES)
        return cls(
            np.array([len(page) for page in pages]), path, words, counts, measures
        )

    @classmethod
    def joined(cls, parts: Sequence["Pages"]) -> "Pages":
        firsts = sizes_to_offsets(np.array([len(part.measures) for part in parts]))
        lengths, paths, words, counts, measures = zip(*parts, strict=True)

        def renumbered(bags: Sequence[np.ndarray]) -> np.ndarray:
            return np.hstack(
                [
                    own + np.array([[first], [0]])
                    for own, first in zip(bags, firsts, strict=False)
                ]
            )

        return cls(
            np.hstack(lengths),
            renumbered(paths),
            renumbered(words),
            np.hstack(counts),
            np.vstack(measures),
        )


@dataclass(frozen=True)
class BlockLabeller:
    """The weights, and the sorted buckets that have a vector. Any other token or word adds nothing to its block."""

    weights: dict[str, np.ndarray]
    buckets: dict[str, np.ndarray]

    def probabilities(self, pages: Sequence[list[Block]]) -> np.ndarray:
        """For the blocks of all pages end to end, the probability of being main text."""
        return sigmoid(ForwardPass(self.weights, self.known(Pages.of(pages))).logits)

    def known(self, pages: Pages) -> Pages:
        """The pages with each bucket replaced by the row of its vector, or left out."""

        def rows(name: str) -> np.ndarray:
            (blocks, buckets), listed = getattr(pages, name), self.buckets[name]
            found = listed.searchsorted(buckets)
            return np.array([blocks, found])[:, np.append(listed, -1)[found] == buckets]

        return pages._replace(path=rows("path"), words=rows("words"))


def fit_block_labeller(
    examples: Sequence[tuple[list[Block], list[bool]]],
    steps: int,
    seed: int,
    pages_per_step: int = 32,
) -> BlockLabeller:
    """Minimise the logistic loss of every block by backpropagation through time."""
    random = np.random.default_rng(seed)
    pages = [Pages.of([blocks]) for blocks, _ in examples]
    labels = [np.array(own, bool) for _, own in examples]
    tokens, on_pages = np.unique(
        np.concatenate([np.unique(page.path[1]) for page in pages]), return_counts=True
    )
    buckets = {
        "path": tokens[on_pages >= 3],
        "words": _select_informative_words(Pages.joined(pages), np.concatenate(labels)),
    }

    labeller = BlockLabeller(
        _init_weights(len(buckets["path"]), len(buckets["words"]), random), buckets
    )
    pages = [labeller.known(page) for page in pages]
    optimiser = Adam(labeller.weights)
    # Short pages are drawn more often, or their few blocks would count for nothing.
    odds = np.array([max(len(own), 1) ** -0.5 for own in labels])
    for step in range(steps):
        drawn = random.choice(len(pages), pages_per_step, p=odds / odds.sum())
        run = ForwardPass(
            labeller.weights, Pages.joined([pages[index] for index in drawn])
        )
        gradients = run.gradients(np.concatenate([labels[index] for index in drawn]))
        optimiser.step(gradients, 0.03 * (1 - step / steps))
    return labeller


def _select_informative_words(pages: Pages, labels: np.ndarray) -> np.ndarray:
    """The buckets whose share in main text is far from chance. With the others, passages would be learnt by heart."""
    buckets, which, counts = np.unique(
        pages.words[1], return_inverse=True, return_counts=True
    )
    in_main = labels[pages.words[0]]
    excess = np.abs(np.bincount(which, in_main) / counts - in_main.mean())
    return buckets[excess > np.maximum(6 * in_main.std() / np.sqrt(counts), 0.3)]


def _init_weights(
    tokens: int, words: int, random: np.random.Generator
) -> dict[str, np.ndarray]:
    """Zero vectors for tokens and words, and random layers whose last row is their bias."""
    layers = {
        "block": (PATH_SIZE + WORD_SIZE + MEASURES + 1, BLOCK_SIZE),
        "entering": (2, BLOCK_SIZE + 1, 4 * STATE_SIZE),
        "recurrent": (2, STATE_SIZE, 4 * STATE_SIZE),
        "output": (BLOCK_SIZE + 2 * STATE_SIZE + 1, 1),
    }
    weights = {
        name: random.normal(0, shape[-2] ** -0.5, shape)
        for name, shape in layers.items()
    }
    weights |= {
        "path": np.zeros((tokens, PATH_SIZE)),
        "words": np.zeros((words, WORD_SIZE)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """The `logits` of some pages' blocks, with the steps that led to them kept for `gradients`."""

    def __init__(self, weights: dict[str, np.ndarray], pages: Pages) -> None:
        self._weights, self._pages = weights, pages
        self._word_shares = (1 / np.maximum(pages.word_counts, 1))[:, None].astype(
            np.float32
        )
        path = _embedding_bag_sum(weights["path"], pages.path, len(pages.measures))
        words = (
            _embedding_bag_sum(weights["words"], pages.words, len(pages.measures))
            * self._word_shares
        )
        self._inputs = _stack_with_bias(path, words, pages.measures)
        self._blocks = np.tanh(self._inputs @ weights["block"])
        self._reading = BidirectionalPass(
            _stack_with_bias(self._blocks),
            pages.lengths,
            weights["entering"],
            weights["recurrent"],
        )
        self._in_context = _stack_with_bias(self._blocks, self._reading.states)
        self.logits = (self._in_context @ weights["output"])[:, 0]

    def gradients(self, labels: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean logistic loss for each array of weights."""
        weights = self._weights
        errors = ((sigmoid(self.logits) - labels) / len(labels))[:, None].astype(
            self.logits.dtype
        )
        to_blocks, to_states, _ = np.hsplit(
            errors @ weights["output"].T, [BLOCK_SIZE, -1]
        )
        to_read, to_entering, to_recurrent = self._reading.backward(to_states)
        to_blocks = (to_blocks + to_read[:, :-1]) * (1 - self._blocks**2)
        to_path, to_words, _ = np.hsplit(
            to_blocks @ weights["block"].T, [PATH_SIZE, PATH_SIZE + WORD_SIZE]
        )
        return {
            "output": self._in_context.T @ errors,
            "recurrent": to_recurrent,
            "entering": to_entering,
            "block": self._inputs.T @ to_blocks,
            "path": _embedding_bag_sum(
                to_path, self._pages.path[::-1], len(weights["path"])
            ),
            "words": _embedding_bag_sum(
                to_words * self._word_shares,
                self._pages.words[::-1],
                len(weights["words"]),
            ),
        }


def _embedding_bag_sum(vectors: np.ndarray, pairs: np.ndarray, bags: int) -> np.ndarray:
    """For each bag, the sum of the vectors that a row of bags and a row of vector numbers put into it."""
    return np.column_stack(
        [np.bincount(pairs[0], own[pairs[1]], bags) for own in vectors.T]
    ).astype(vectors.dtype)


def _stack_with_bias(*parts: np.ndarray) -> np.ndarray:
    return np.hstack([*parts, np.ones((len(parts[0]), 1), np.float32)])


def _hash_path_tokens(path: tuple[str, ...]) -> list[int]:
    """The path's tokens, and again the outermost and the parent's: a form around a page is not one inside it."""
    placed = [f"^{token}" for token in path[:1]] + [
        f">{token}" for token in path[-2:-1]
    ]
    return [zlib.crc32(token.encode()) for token in (*path, *placed)]


def _extract_block_features(page: list[Block]) -> Iterator[tuple[float, ...]]:
    """For each block: its size and form, and how it lies to its neighbours, the bulk of the text and the title."""
    if not page:
        return
    unlinked = Counter()
    for block in page:
        unlinked[block.container] += len(block.text) * (1 - block.link_share)
    fullest = max(1, *unlinked.values())
    bulk = [unlinked[block.container] / fullest for block in page]
    titles = [at for at, block in enumerate(page) if "h1" in block.path]
    near_bulk = _get_container_range(page, bulk.index(max(bulk)))
    near_title = (
        _get_container_range(page, max(reversed(titles), key=bulk.__getitem__))
        if titles
        else range(0)
    )

    for at, (before, block, after) in enumerate(
        zip([None, *page], page, [*page[1:], None], strict=False)
    ):
        yield (
            min(math.log(len(block.text) + 1), 6.5) / 2 - 2,
            block.link_share,
            block.text[-1:] in ".!?",
            before is not None and before.container == block.container,
            after is not None and after.container == block.container,
            min(before.depth - block.shared_depth, 4) / 2 if before else 0,
            min(block.depth - block.shared_depth, 4) / 2 if before else 0,
            bulk[at],
            at in near_bulk,
            at in near_title,
            len(page) < 4,
        )


def _get_container_range(page: list[Block], at: int) -> range:
    """The blocks that lie, at any depth, in the container of one block."""
    first = at
    last = at + 1
    depth = page[at].depth - 1
    while first and page[first].shared_depth >= depth:
        first -= 1
    while last < len(page) and page[last].shared_depth >= depth:
        last += 1
    return range(first, last)
