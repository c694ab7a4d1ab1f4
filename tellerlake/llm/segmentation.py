"""SentencePiece encoding that samples distinct segmentations without replacement, and decoding.

Adding Gumbel noise to the log probability of every segmentation and taking the top k yields k
samples without replacement (Kool et al., "Stochastic Beams and Where to Find Them", 2019). There are
far too many segmentations to enumerate, so the noise is generated top-down during an A* search
(Maddison et al., "A* Sampling", 2014): a set of paths is ranked by its maximum perturbed score, which
is itself a Gumbel variable whose location is the log of the set's total probability.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tellerlake.functions import ColumnOrName, as_column
from tellerlake.llm.expressions import ROW_COLUMN, text_or_empty, unpack_columns
from tellerlake.llm.lattice import WORD_END, Lattice, PieceTrie
from tellerlake.llm.vocabulary import Vocabulary

_SAMPLE_COLUMNS = "sample_no int, ids array<int>, log_probability double, log_inclusion double, round_trip boolean"

# Bytes of text per lattice. A lattice uses about 120 times this much memory; a larger value is only slightly faster.
_LATTICE_BYTES = 2**18


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    samples: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each full text, or all of them if there are fewer.

    A row's samples depend only on its key, its text and the seed, never on partitioning, so task
    retries are deterministic. No shuffle is required.

    Duplicate rows get identical samples, and null keys are treated like any other key. A null or empty
    text has one segmentation with no ids. Other columns are ignored. Empty input produces empty output.

    Args:
        alpha: The exponent applied to piece probabilities. At 0 all segmentations are equally
            likely; larger values concentrate the samples near the most likely one.

    Returns:
        One row per sample, with the key columns and:

        * ``sample_no``: the 1-based sampling order.
        * ``ids``: the piece ids.
        * ``log_probability``: the log probability, normalized over all segmentations of the text.
        * ``log_inclusion``: the log inclusion probability. Weighting by probability divided by
          inclusion probability gives unbiased estimates.
        * ``round_trip``: whether the ids decode to the original text.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be at least 1, and alpha must not be negative")
    keyed_df = docs.select(
        struct(*key_cols).alias(ROW_COLUMN),
        shiftrightunsigned(xxhash64(lit(seed), *key_cols), 1).alias("seed"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = None
        for batch in batches:
            trie = trie or PieceTrie(vocabulary)
            for chunk in _slice_batch(batch):
                yield _encode_rows(chunk, trie, samples, alpha)

    sample_schema = StructType.fromDDL(_SAMPLE_COLUMNS)
    encoded_df = keyed_df.mapInArrow(
        encode_batches, StructType([keyed_df.schema[ROW_COLUMN], *sample_schema])
    )
    return unpack_columns(
        encoded_df, **{name: col(name) for name in sample_schema.names}
    )


def decode(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. See ``Vocabulary.decode`` for how invalid ids are handled."""

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return decode_udf(as_column(ids).cast("array<int>"))


@dataclass(order=True)
class _Branch:
    """The paths that start with ``prefix`` followed by one of ``choices``. Their top perturbed score is ``-cost``."""

    cost: float
    prefix: np.ndarray = field(compare=False)
    choices: list[int] = field(compare=False)


class _Search:
    """Gumbel-perturbed A* search over one text's lattice. The queued branches always partition the unsampled paths."""

    def __init__(self, lattice: Lattice, text_index: int, seed: int) -> None:
        self.lattice = lattice
        self.words = range(*lattice.word_offsets[text_index : text_index + 2])
        self.random = np.random.default_rng(seed)
        self.paths: list[np.ndarray] = []
        self.log_probabilities: list[float] = []
        self._queue: list[_Branch] = []
        empty_path = np.empty(0, np.intp)
        if self.words:
            choices = list(lattice.edges_of(lattice.word_node[self.words[0]]))
            self._queue.append(_Branch(-self.random.gumbel(), empty_path, choices))
        else:
            self.paths.append(empty_path)
            self.log_probabilities.append(0.0)

    def draw(
        self, walks: np.ndarray, walk_offsets: np.ndarray, remaining_samples: int
    ) -> None:
        """Sample the best path of the top-scoring branch, if any, and enqueue the rest of that branch.

        A branch's argmax is independent of its maximum score and is distributed as an ordinary
        sample. After the word in which the branch begins, the path therefore follows newly sampled ``walks``.
        """
        if not self._queue:
            return
        branch = heapq.heappop(self._queue)
        next_word = (
            self.words.start
            + np.count_nonzero(self.lattice.target[branch.prefix] == WORD_END)
            + 1
        )
        suffix = walks[walk_offsets[next_word] : walk_offsets[self.words.stop]]
        path = np.concatenate(
            [branch.prefix, self._finish_word(branch.choices), suffix]
        )
        edge_probs = self.lattice.probability.take(path)
        self.paths.append(path)
        self.log_probabilities.append(np.log(edge_probs).sum())
        self._queue_departures(branch, path, edge_probs, remaining_samples + 1)

    def log_inclusions(self) -> list[float]:
        """Return, for each sample, the log probability that its perturbed score exceeds the best unsampled score."""
        threshold = -self._queue[0].cost if self._queue else -math.inf
        margins = (log_prob - threshold for log_prob in self.log_probabilities)
        # log(1 - exp(-exp(margin))) rounds to margin for large negative values, and to 0 for large positive ones.
        return [
            (
                margin
                if margin < -40
                else math.log(-math.expm1(-math.exp(min(margin, 40))))
            )
            for margin in margins
        ]

    def _finish_word(self, choices: Sequence[int]) -> list[int]:
        edges = []
        while True:
            cumulative_probs = self.lattice.probability.take(choices).cumsum()
            edges.append(
                choices[
                    cumulative_probs.searchsorted(
                        (1 - self.random.random()) * cumulative_probs[-1]
                    )
                ]
            )
            if (node := self.lattice.target[edges[-1]]) == WORD_END:
                return edges
            choices = self.lattice.edges_of(node)

    def _queue_departures(
        self, branch: _Branch, path: np.ndarray, edge_probs: np.ndarray, top_k: int
    ) -> None:
        """Partition the branch's other paths by where they diverge from ``path``, and enqueue the best ``top_k``."""
        start = len(branch.prefix)
        other_choices = [edge for edge in branch.choices if edge != path[start]]
        masses = 1 - edge_probs
        masses[:start], masses[start] = (
            0,
            self.lattice.probability.take(other_choices).sum(),
        )
        masses[1:] *= edge_probs[:-1].cumprod()
        branch_points = np.flatnonzero(masses > 1e-300)
        # A Gumbel variable at log(mass), truncated at the branch's own score s, is -log(exp(-s) + Exp(1) / mass).
        delays = self.random.standard_exponential(len(branch_points)) / masses.take(
            branch_points
        )
        for i in (
            delays.argpartition(top_k)[:top_k]
            if len(delays) > top_k
            else range(len(delays))
        ):
            step = branch_points[i]
            siblings = (
                other_choices
                if step == start
                else self.lattice.edges_beside(path[step])
            )
            choices = [edge for edge in siblings if edge != path[step]]
            heapq.heappush(
                self._queue,
                _Branch(
                    math.log(math.exp(branch.cost) + delays[i]), path[:step], choices
                ),
            )


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into chunks of about ``_LATTICE_BYTES`` of text."""
    chunk_ids = pc.binary_length(batch["text"]).to_numpy().cumsum() // _LATTICE_BYTES
    for start, length in zip(
        *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
    ):
        yield batch.slice(start, length)


def _encode_rows(
    batch: pa.RecordBatch, trie: PieceTrie, samples: int, alpha: float
) -> pa.RecordBatch:
    """Encode a batch, running its searches in lockstep so each round's sampling is vectorized across all words."""
    lattice = Lattice(batch["text"].to_pylist(), trie, alpha)
    searches = [
        _Search(lattice, text_index, seed)
        for text_index, seed in enumerate(batch["seed"].to_pylist())
    ]
    for remaining_samples in reversed(range(samples)):
        seeds = np.concatenate(
            [
                search.random.bit_generator.random_raw(len(search.words))
                for search in searches
            ]
        )
        walks, walk_offsets = lattice.sample_words(seeds)
        for search in searches:
            search.draw(walks, walk_offsets, remaining_samples)

    pieces = [lattice.piece.take(path) for search in searches for path in search.paths]
    ids = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, pieces)]), np.concatenate(pieces)
    )
    source_rows = batch.take(
        np.arange(len(batch)).repeat([len(search.paths) for search in searches])
    )
    return pa.record_batch(
        {
            ROW_COLUMN: source_rows[ROW_COLUMN],
            "sample_no": pa.array(
                [i + 1 for search in searches for i in range(len(search.paths))],
                pa.int32(),
            ),
            "ids": ids,
            "log_probability": [
                log_prob for search in searches for log_prob in search.log_probabilities
            ],
            "log_inclusion": [
                log_prob for search in searches for log_prob in search.log_inclusions()
            ],
            "round_trip": pc.equal(
                trie.vocabulary.decode(ids).cast(pa.binary()), source_rows["text"]
            ),
        }
    )
