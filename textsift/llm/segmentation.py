"""Several different segmentations of each text into SentencePiece pieces, sampled without replacement.

A text's segmentations are the paths through a lattice whose edges are pieces.
Paths are drawn by the Gumbel top-k trick: were each path's log-probability
perturbed by its own Gumbel noise, the k largest would be a sample without
replacement. An A* search finds them without listing the paths. It keeps sets of
paths that share a beginning, each with the largest perturbed value in it, which
can be drawn from the set's total probability alone; the set with the largest
value is opened, its best path is taken out, and what is left of it is parted by
where the paths leave that one.

No piece runs over the end of a word, so a text's lattice is a row of word
lattices. These are built once per distinct word and walked for all words of many
texts at a time.
"""

from __future__ import annotations

import heapq
import itertools
import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.words import mix

GROUP_CHARS = 400_000  # of the texts that are worked on together
SPACED_WORD = re.compile(" *[^ ]+| +")
LONG_WORD = 100  # characters; longer words are parted where no piece crosses, which keeps lattices short
NEGLIGIBLE = -45.0  # log-probability of a set of paths that double precision cannot tell from none
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """The pieces of a ``.model`` file, found by their characters' hash; ``by_length`` also has their beginnings, with -1 as id.

    A file of the unigram kind has log-probabilities. One of the BPE kind ranks its
    pieces by how early they were merged, frequent ones first; there a piece's
    log-probability is taken to fall with the logarithm of its rank, as word
    frequencies do.
    """

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
        if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("the model changes texts before it parts them")
        ranked = model.trainer_spec.model_type == model.trainer_spec.BPE
        normal = [(i, p.piece.replace("▁", " "), p.score) for i, p in enumerate(model.pieces) if p.type == p.NORMAL]
        if any(re.search("[^ ] ", text) for _, text, _ in normal):
            raise ValueError("pieces run over the end of a word")
        self.bytes = np.array([i for i, p in enumerate(model.pieces) if p.type == p.BYTE], np.int32)
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == p.UNKNOWN)
        self.least = -math.log(len(model.pieces)) if ranked else min(score for _, _, score in normal)
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for length in range(1, max(len(text) for _, text, _ in normal) + 1):
            own = {text[:length]: (-1, 0.0) for _, text, _ in normal if len(text) > length}
            own |= {text: (i, -math.log(3 + max(0.0, -score if score > -1e8 else 0.0)) if ranked else score) for i, text, score in normal if len(text) == length}
            codes = np.array([[ord(c) for c in text] for text in own], np.uint64).reshape(-1, length)
            hashes = np.zeros(len(own), np.uint64)
            for column in codes.T:
                hashes = hashes * HASH_FACTOR + column
            order, (ids, scores) = np.argsort(hashes), zip(*own.values())
            self.by_length[length] = hashes[order], np.array(ids, np.int32)[order], np.array(scores, np.float32)[order]

    def matches(self, codes: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        """For each length the places in ``codes`` where a piece begins, with its id and score; ``left`` characters remain in a word."""
        at, hashes = np.arange(len(codes), dtype=np.int32), np.zeros(len(codes), np.uint64)
        for length, (known, ids, scores) in self.by_length.items():
            inside = left[at] >= length
            at, hashes = at[inside], hashes[inside]
            hashes = hashes * HASH_FACTOR + codes[at + length - 1]
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            begun = known[place] == hashes
            at, hashes, place = at[begun], hashes[begun], place[begun]
            whole = ids[place] >= 0
            yield at[whole], length, ids[place[whole]], scores[place[whole]]

    def parts(self, word: str) -> list[str]:
        """A long word cut, every ``LONG_WORD`` characters or later, where no piece of it crosses."""
        codes = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), "<u4")
        crossing = np.zeros(len(codes) + 1, np.int64)
        for at, length, _, _ in self.matches(codes, np.arange(len(codes), 0, -1)):
            crossing[at + 1] += 1
            crossing[at + length] -= 1
        free, cuts = np.flatnonzero(np.cumsum(crossing) == 0), [0]
        while (next_ := np.searchsorted(free, cuts[-1] + LONG_WORD)) < len(free):
            cuts.append(int(free[next_]))
        return [word[a:b] for a, b in zip(cuts, [*cuts[1:], len(word)]) if a < b]

    def spell(self, edges: np.ndarray) -> np.ndarray:
        """Piece ids, with a character that is no piece (a negative number) given by its bytes, or else as unknown."""
        odd = edges < 0
        if not odd.any():
            return edges
        if not len(self.bytes):
            return np.where(odd, self.unknown, edges)
        codes, sizes = -edges[odd] - 1, np.ones(len(edges), np.int64)
        sizes[odd] += (codes > 0x7F).astype(int) + (codes > 0x7FF) + (codes > 0xFFFF)
        whole = np.repeat(edges, sizes)
        spelled = np.frombuffer(codes.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        whole[np.repeat(odd, sizes)] = self.bytes[spelled]
        return whole


class WordLattices:
    """The lattices of distinct words side by side; a state is a position in a word.

    A state's edges stand together from ``first_edge`` on. ``upto`` holds the running
    sums of their probabilities, given that the path has come to the state.
    """

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        lengths = np.array([len(w) for w in words])
        self.start = np.cumsum(lengths) - lengths
        ends = np.repeat(self.start + lengths, lengths)
        left = (ends - np.arange(len(codes))).astype(np.int32)  # characters from a state to its word's end
        edges, single = [], np.zeros(len(codes), bool)
        for edge in vocabulary.matches(codes, left):
            edges.append(edge)
            if edge[1] == 1:
                single[edge[0]] = True
        odd = np.flatnonzero(~single).astype(np.int32)
        width = 1 + (codes[odd] > 0x7F).astype(int) + (codes[odd] > 0x7FF) + (codes[odd] > 0xFFFF)
        edges.append((odd, 1, -codes[odd].astype(np.int32) - 1, (width * vocabulary.least).astype(np.float32)))
        # states by their distance from the word's end, the order of the backward pass
        counts = np.zeros(len(codes), np.int64)
        for own, *_ in edges:
            counts[own] += 1
        order, total = np.argsort(left.astype(np.min_scalar_type(left.max())), kind="stable"), int(counts.sum())
        self.first_edge = np.zeros(len(codes), np.int64)
        self.first_edge[order] = heads = np.cumsum(counts[order]) - counts[order]
        self.source, self.piece = np.zeros(total, np.int32), np.zeros(total, np.int32)
        to, score, free = np.zeros(total, np.int32), np.zeros(total, np.float32), self.first_edge.copy()
        for own, length, ids, scores in edges:
            place = free[own]
            self.source[place], to[place], self.piece[place], score[place] = own, own + length, ids, scores
            free[own] += 1
        del edges, free
        at_end = to == ends[self.source]
        below, log_sum = np.where(at_end, np.int32(len(codes)), to), np.zeros(len(codes) + 1)
        levels = np.searchsorted(left[order], np.arange(1, int(left.max()) + 2))
        for a, b in zip(levels.tolist(), levels[1:].tolist()):
            if a < b:
                first, last = heads[a], heads[b] if b < len(heads) else total
                log_sum[order[a:b]] = np.logaddexp.reduceat(score[first:last] + log_sum[below[first:last]], heads[a:b] - first)
        self.log_share = score + log_sum[below] - log_sum[self.source]
        del score
        self.upto = np.exp(self.log_share)
        first = self.upto[heads]
        np.cumsum(self.upto, out=self.upto)
        self.upto -= np.repeat(self.upto[heads] - first, counts[order])
        self.upto[heads + counts[order] - 1] = np.inf
        self.next = np.where(at_end, np.int32(-1), to)

    def walk(self, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path through each word, as edges one after another, and where each word's edges begin."""
        state, at, steps, counts = self.start[words], np.arange(len(words)), [], np.zeros(len(words), np.int64)
        while len(at):
            keys = keys * np.uint64(6364136223846793005) + np.uint64(1442695040888963407)
            chance, edge = (keys >> np.uint64(11)) * 2.0**-53, self.first_edge[state]
            later = np.flatnonzero(self.upto[edge] <= chance)
            while len(later):
                edge[later] += 1
                later = later[self.upto[edge[later]] <= chance[later]]
            steps.append((at, edge))
            counts[at] += 1
            state = self.next[edge]
            going = state >= 0
            state, at, keys = state[going], at[going], keys[going]
        begins = np.concatenate([[0], np.cumsum(counts)])
        path = np.zeros(begins[-1], np.int64)
        for i, (at, edge) in enumerate(steps):
            path[begins[at] + i] = edge
        return path, begins

    def pick(self, state: int, without: list[int], chance: float) -> int:
        """An edge of ``state`` that is not in ``without``, by its probability among those."""
        edge = int(self.first_edge[state])
        edges = [edge]
        while self.upto[edge] != np.inf:
            edge += 1
            edges.append(edge)
        edges = [e for e in edges if e not in without]
        shares = [math.exp(self.log_share[e]) for e in edges]
        chance *= sum(shares)
        for edge, share in zip(edges, shares):
            chance -= share
            if chance < 0:
                break
        return edge


def sample_paths(
    lattices: WordLattices, words: np.ndarray, walks: list[tuple[np.ndarray, np.ndarray]], key: int
) -> list[tuple[np.ndarray, float, float]]:
    """As many different paths through a text as there are ``walks``, or all there are.

    Each path comes with its log-probability and the logarithm of the chance that a
    sample of this size includes it, estimated from the first value left out.
    ``walks`` are independent random paths; each serves as the rest of one result
    behind the word where that leaves the earlier ones.
    """
    if not len(words):
        return [(np.zeros(0, np.int64), 0.0, 0.0)]
    draw = random.Random(key)
    # a set of paths: minus its largest value, a tie-breaker, the path it leaves, at which step, and the edges it doesn't go on by
    first = -math.log(-math.log(draw.random() or 0.5))
    sets, found, ties = [(-first, 0, np.zeros(0, np.int64), 0, [])], [], 0
    while sets and len(found) < len(walks):
        value, _, other, step, without = heapq.heappop(sets)
        begin, (path, begins) = other[:step], walks[len(found)]
        word = int((lattices.next[begin] < 0).sum())
        state, steps = int(lattices.source[other[step]] if without else lattices.start[words[0]]), []
        while state >= 0:
            steps.append(lattices.pick(state, [] if steps else without, draw.random()))
            state = int(lattices.next[steps[-1]])
        whole = np.concatenate([begin, steps, path[begins[word + 1] :]]).astype(np.int64)
        shares = lattices.log_share[whole]
        upto = np.cumsum(shares)
        found.append((whole, float(upto[-1])))
        # part what is left of the set by the step at which its paths leave this one
        near = max(step + 1, int(np.searchsorted(-upto, -NEGLIGIBLE)))
        before, left = (upto - shares)[step:near], -np.expm1(shares[step:near])
        left[0] -= np.exp(lattices.log_share[without]).sum() if without else 0.0
        noise = mix(np.arange(len(left), dtype=np.uint64) + np.uint64(draw.getrandbits(64)))
        gumbel = -np.log(-np.log(((noise >> np.uint64(12)) + 0.5) * 2.0**-52))
        some = np.flatnonzero(left > 1e-12)
        largest = -np.logaddexp(value, -(before[some] + np.log(left[some]) + gumbel[some]))
        for i in np.argsort(-largest)[: len(walks) - len(found) + 1].tolist():
            ties, at = ties + 1, int(some[i])
            heapq.heappush(sets, (-float(largest[i]), ties, whole, step + at, [*(without if at == 0 else []), int(whole[step + at])]))
    if not sets:
        return [(path, log_share, 0.0) for path, log_share in found]
    return [(path, log_share, _log_chance(log_share + sets[0][0])) for path, log_share in found]


def _log_chance(x: float) -> float:
    """The logarithm of 1 - exp(-exp(x)), which is x itself where that is small."""
    return x if x < -30 else math.log(-math.expm1(-math.exp(min(x, 30))))


def spaced_words(text: str) -> list[str]:
    """The words of ``text``, which begins with a space, each with the spaces before it; those at the end are one more."""
    if "  " in text or "\0" in text or text.endswith(" "):
        return SPACED_WORD.findall(text)
    return text.replace(" ", "\0 ").split("\0")[1:]


def numbered_words(texts: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """How many words each text has, a number for each of all their words, and the distinct words by number."""
    rows = [spaced_words(" " + text.replace("▁", " ")) if text else [] for text in texts]
    if max(map(len, itertools.chain.from_iterable(rows)), default=0) > LONG_WORD:
        rows = [[part for word in row for part in (vocabulary.parts(word) if len(word) > LONG_WORD else [word])] for row in rows]
    sizes, numbers = np.array([len(row) for row in rows]), defaultdict(itertools.count().__next__)
    words = np.fromiter(map(numbers.__getitem__, itertools.chain.from_iterable(rows)), np.int32, sizes.sum())
    return sizes, words, list(numbers)


def segment_group(texts: list[str], keys: np.ndarray, vocabulary: Vocabulary, samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text its sampled segmentations: piece ids, log-probability, log-chance of inclusion."""
    sizes, words, distinct = numbered_words(texts, vocabulary)
    if not distinct:
        return [[(np.zeros(0, np.int32), 0.0, 0.0)] for _ in texts]
    lattices, ends = WordLattices(distinct, vocabulary), np.cumsum(sizes)
    place = np.arange(len(words)) - np.repeat(ends - sizes, sizes)
    walks = []
    for i in range(samples):
        own = mix(np.repeat(keys, sizes) + (place * samples + i).astype(np.uint64) * HASH_FACTOR)
        walks.append(lattices.walk(words, own))
    results = []
    for key, end, size in zip(keys.tolist(), ends.tolist(), sizes.tolist()):
        own = [(path[begins[end - size] : begins[end]], begins[end - size : end + 1] - begins[end - size]) for path, begins in walks]
        paths = sample_paths(lattices, words[end - size : end], own, key)
        results.append([(vocabulary.spell(lattices.piece[path]), *scores) for path, *scores in paths])
    return results


def sample_segmentations(docs: DataFrame, model: str, samples: int = 2, seed: int = 42, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, sample, pieces, log_probability, log_inclusion`` of up to ``samples`` different segmentations of every row's whole text.

    ``sample`` counts from 0 in the order of the perturbed values. A text with fewer
    segmentations gives them all; an empty or null one gives its only one, without
    pieces. The id and the seed alone decide what is drawn, so rows with equal ids and
    texts get equal rows. ``model`` is a SentencePiece file, at the same path everywhere.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model)
        for batch in batches:
            texts, keys = batch["text"].to_pylist(), batch["key"].to_numpy().view(np.uint64)
            group = np.cumsum([len(text) for text in texts]) // GROUP_CHARS
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
                if len(part):
                    yield segmented(batch["id"], part, segment_group([texts[i] for i in part], keys[part], vocabulary, samples))

    def segmented(ids: pa.Array, part: np.ndarray, found: list[list[tuple[np.ndarray, float, float]]]) -> pa.RecordBatch:
        """A row per segmentation; their pieces stay one array, as turning each into a list takes long."""
        counts = [len(own) for own in found]
        pieces, log_probability, log_inclusion = zip(*itertools.chain.from_iterable(found))
        ends = np.cumsum([0, *map(len, pieces)])
        columns = {
            "id": ids.take(pa.array(np.repeat(part, counts))),
            "sample": pa.array(np.concatenate([np.arange(n) for n in counts]), pa.int32()),
            "pieces": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(pieces), pa.int32())),
            "log_probability": pa.array(log_probability, pa.float64()),
            "log_inclusion": pa.array(log_inclusion, pa.float64()),
        }
        return pa.RecordBatch.from_pydict(columns)

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    keyed = docs.select(F.col(id_column).alias("id"), F.xxhash64(F.col(id_column), F.lit(seed)).alias("key"), text.alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    return keyed.mapInArrow(rows, f"id {kind}, sample int, pieces array<int>, log_probability double, log_inclusion double")


def decode_pieces(segmented: DataFrame, model: str, pieces_column: str = "pieces") -> DataFrame:
    """``segmented`` with ``text`` in place of its pieces; null pieces give a null text."""
    rest = [name for name in segmented.columns if name not in (pieces_column, "text")]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=model)
        for batch in batches:
            yield batch[rest].assign(text=[None if ids is None else processor.decode(ids.tolist()) for ids in batch[pieces_column]])

    kinds = [f"`{name}` {segmented.schema[name].dataType.simpleString()}, " for name in rest]
    return segmented.select(*[F.col(f"`{name}`") for name in [*rest, pieces_column]]).mapInPandas(rows, "".join(kinds) + "text string")
