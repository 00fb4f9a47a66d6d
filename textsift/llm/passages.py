"""Passages that documents share, word for word or with small edits, and their removal.

Runs of five words are hashed, and the least hash of every few neighbouring runs
is kept as a seed. Each seed points to the first document that has it, so a
passage in many documents gives one link per document, not one per pair. The
seeds that two documents share are chained: a chain goes forward in both texts,
gains by every seed and pays for gaps. What stands between the seeds of a chain,
and on either side of it, is then aligned word by word, with changed, added and
left out words. Seeds are dense, as a short passage with many edits has few left.

The first document with a seed need not have the whole passage around it. Where a
document's shared seeds follow one another closely, all its runs of a passage's
least length are therefore looked up too, each in the first document that has the
whole run. So no passage that is the same word for word is missed.

An edited passage may also be new as a whole while its parts stand in different
earlier documents, each part too short to count. Seeds of such patchwork are
linked a second time, to the first document that is patchwork there too.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from textsift.llm.stages import staged, staged_for_now, text_bytes
from textsift.llm.words import GROUP_BYTES, groups_of_word_ids, mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SEED_WORDS = 5
NEIGHBOURS = 3  # runs of words of which the least is a seed
GAP_COST = 0.05  # for each word skipped in either text
CHAIN_WORDS = 12  # shorter chains are chance matches
MARGIN = 96  # words on either side of a chain that are aligned too
BAND = 12  # words by which one text may run ahead of the other beyond a chain's ends
GAIN, LOSS = 3, 2  # there, for a common word and for one that differs, so that a lone common word outweighs a change before it
PIECE_GAP = 25  # words between seeds up to which they count as one piece, and between pieces as one patchwork
PART_LOSS = 10  # words not in common between two seeds, from which a chain may be parted there


def first_ones(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each key is the first of its owner with that value; ``owner`` never falls."""
    order = np.argsort(keys, kind="stable")
    again = (np.diff(keys[order]) == 0) & (np.diff(owner[order]) == 0)
    first = np.ones(len(keys), bool)
    first[order[1:][again]] = False
    return first


def windows(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where runs of ``length`` lie in texts of these sizes that stand one after another.

    Gives each run's place among all words, its text and its place there.
    """
    counts = np.maximum(sizes - length + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    return at + (np.cumsum(sizes) - sizes)[owner], owner, at


def seeds(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The seeds of texts of ``sizes`` words: text, position in it, hash, and whether it is the text's first with that hash.

    ``ids`` are the numbers of all their words.
    """
    place, owner, at = windows(sizes, SEED_WORDS)
    if not len(place):
        return owner, at.astype(np.int32), np.zeros(0, np.int64), np.zeros(0, bool)
    count = len(ids) - SEED_WORDS + 1
    runs = np.zeros(count, np.uint64)
    for i in range(SEED_WORDS):
        runs = mix(runs * np.uint64(3) + ids[i : count + i])
    runs = runs[place]
    # a word said over and over gives equal runs; numbering them keeps their order
    changed = np.flatnonzero((np.diff(runs, prepend=~runs[:1]) != 0) | (at == 0))
    repeat = np.arange(len(runs)) - np.repeat(changed, np.diff(changed, append=len(runs)))
    again = np.flatnonzero(repeat)
    runs[again] = mix(runs[again] + repeat[again].astype(np.uint64))
    # the least of every few neighbours, or of all in a text that has fewer
    left = np.maximum(sizes - SEED_WORDS + 1, 0)[owner] - at
    begins = np.flatnonzero((left >= NEIGHBOURS) | (at == 0))
    least, lowest = begins.copy(), runs[begins]
    for i in range(1, NEIGHBOURS):
        next_ = np.minimum(begins + i, len(runs) - 1)
        lower = (left[begins] > i) & (runs[next_] < lowest)
        least[lower], lowest[lower] = next_[lower], runs[next_[lower]]
    chosen = np.zeros(len(runs), bool)
    chosen[least] = True
    owner, at, runs = owner[chosen], at[chosen], runs[chosen]
    return owner, at.astype(np.int32), runs.view(np.int64), first_ones(runs, owner)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words, put together from runs whose lengths are powers of two."""
    count = len(words) - length + 1
    if count < 1:
        return np.zeros(0, np.int64)
    part, size, done = mix(words.astype(np.uint64) + np.uint64(1)), 1, 0
    runs = np.zeros(count, np.uint64)
    while done < length:
        if length & size:
            runs = mix(runs * np.uint64(3) + part[done : done + count])
            done += size
        if done < length:
            part = mix(part[:-size] * np.uint64(3) + part[size:])
            size *= 2
    return runs.view(np.int64)


def stretches(at: np.ndarray) -> list[tuple[int, int]]:
    """Where words may be shared, given the ordered places of shared seeds: from the first word up to the end.

    Within a shared passage, seeds are at most ``NEIGHBOURS`` apart, and the
    outer ones are nearer than that to its ends.
    """
    breaks = np.flatnonzero(np.diff(at) > NEIGHBOURS) + 1
    starts, lasts = at[np.concatenate([[0], breaks])], at[np.concatenate([breaks - 1, [-1]])]
    return [(max(a - NEIGHBOURS + 1, 0), b + SEED_WORDS + NEIGHBOURS - 1) for a, b in zip(starts.tolist(), lasts.tolist())]


def joined(at: np.ndarray, first_id: np.ndarray, first_at: np.ndarray, length: int) -> list[tuple[int, int, int, int, int]]:
    """Passages made of equal runs of ``length`` words: start and end, the other document, start and end there."""
    order = np.lexsort((at, at - first_at, first_id))
    at, first_id, first_at = at[order], first_id[order], first_at[order]
    apart = (np.diff(first_id) != 0) | (np.diff(at - first_at) != 0) | (np.diff(at) > length)
    heads = np.concatenate([[0], np.flatnonzero(apart) + 1])
    lasts = np.concatenate([heads[1:] - 1, [len(at) - 1]])
    return list(zip(*(x.tolist() for x in (at[heads], at[lasts] + length, first_id[heads], first_at[heads], first_at[lasts] + length))))


def covering(passages: list[tuple[int, ...]], known: list[tuple[int, int]]) -> list[tuple[int, ...]]:
    """As few of ``passages`` as hold every word that they hold together, without those inside a ``known`` one."""
    reach, left = -1, []
    for start, _, end, passage in sorted([(a, 0, b, None) for a, b in known] + [(p[0], 1, p[1], p) for p in passages], key=lambda x: x[:3]):
        if passage is None:
            reach = max(reach, end)
        elif end > reach:
            left.append(passage)
    kept, upto, best = [], -1, None
    for passage in left:
        if best and passage[0] > upto:
            kept.append(best)
            upto, best = best[1], None
        if passage[1] > max(upto, best[1] if best else -1):
            best = passage
    return kept + [best] if best else kept


def patchwork(at: np.ndarray, first_id: np.ndarray, min_words: int) -> np.ndarray:
    """Which of a text's shared seeds lie in a stretch whose parts come from different documents, none of them long.

    ``at`` are the places of the seeds, ``first_id`` the documents they point to. A
    stretch may be shorter than ``min_words``, as edits can have taken its outer seeds.
    """
    chosen = np.zeros(len(at), bool)
    if not len(at):
        return chosen
    order = np.lexsort((at, first_id))
    places, ids = at[order], first_id[order]
    heads = np.flatnonzero((np.diff(ids, prepend=ids[:1] - 1) != 0) | (np.diff(places, prepend=places[:1]) > PIECE_GAP))
    lasts = np.append(heads[1:], len(at)) - 1
    starts, ends = places[heads], places[lasts] + SEED_WORDS
    if np.count_nonzero(ends - starts >= CHAIN_WORDS) < 2:
        return chosen
    reach = np.zeros(int(at.max()) + SEED_WORDS + 1, np.int32)
    long = ends - starts >= min_words
    np.add.at(reach, starts[long], 1)
    np.add.at(reach, ends[long], -1)
    inside = np.cumsum(np.cumsum(reach) > 0)  # words up to each place that long parts hold
    short = np.flatnonzero(~long & (ends - starts >= CHAIN_WORDS) & (inside[ends - 1] - inside[starts] < ends - starts - 1))
    short = short[np.argsort(starts[short], kind="stable")]
    if len(short) < 2:
        return chosen
    upto = np.maximum.accumulate(ends[short])
    breaks = np.flatnonzero(starts[short][1:] - upto[:-1] > PIECE_GAP) + 1
    for group in np.split(short, breaks):
        if ends[group].max() - starts[group[0]] >= min_words - PIECE_GAP and len(np.unique(ids[heads[group]])) > 1:
            for piece in group:
                chosen[order[heads[piece] : lasts[piece] + 1]] = True
    return chosen


def chain(own: np.ndarray, other: np.ndarray) -> list[list[int]]:
    """Split matches, given by their positions in two texts, into chains that go forward in both.

    A chain's score is ``SEED_WORDS`` for every match less the gap costs. A
    Fenwick tree over the positions in the other text holds the best score so
    far, so each match finds what to follow in logarithmic time. Chains are
    indices of matches, the best chain first; a match is in one chain at most.
    """
    order = np.lexsort((-other, own))
    steps, leaps = np.diff(own[order]), np.diff(other[order])
    if (steps > 0).all() and (leaps > 0).all() and (GAP_COST * (steps + leaps) < SEED_WORDS).all():
        return [order.tolist()]  # every match follows the one before it, and gains by it
    order = order.tolist()
    rank = (np.unique(other, return_inverse=True)[1] + 1).tolist()
    size, reach = max(rank, default=0), (GAP_COST * (own + other)).tolist()
    best: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
    score, before = [0.0] * len(order), [-1] * len(order)
    for i in order:
        # gaps cost the same per word, so scores compare by their value at the start of both texts
        value, previous, at = -np.inf, -1, rank[i] - 1
        while at > 0:
            if best[at][0] > value:
                value, previous = best[at]
            at -= at & -at
        value -= reach[i]
        score[i], before[i] = SEED_WORDS + max(value, 0.0), previous if value > 0 else -1
        entry, at = (score[i] + reach[i], i), rank[i]
        while at <= size:
            best[at] = max(best[at], entry)
            at += at & -at
    chains, used = [], [False] * len(order)
    for i in sorted(order, key=lambda i: -score[i]):
        found = []
        while i >= 0 and not used[i]:
            used[i] = True
            found.append(i)
            i = before[i]
        if found:
            chains.append(found[::-1])
    return chains


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a whole row of the table at a time in the bits of one number."""
    if len(a) == len(b) and (a == b).all():
        return len(a)
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def extensions(pairs: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """For each pair of texts, how many words from their starts stay alike, in either.

    A common word gains ``GAIN``; a changed, added or left out one loses ``LOSS``. All pairs
    go through their tables together, row by row, near the diagonal only.
    """
    size, offsets = max((min(len(a), len(b) + BAND) for a, b in pairs), default=0), np.arange(2 * BAND + 1)
    own, other = np.full((len(pairs), size), -1, np.int32), np.full((len(pairs), size + 2 * BAND), -2, np.int32)
    for i, (a, b) in enumerate(pairs):
        own[i, : len(a)] = a[:size]
        other[i, BAND : BAND + len(b)] = b[: size + BAND]
    # column d stands for the other text being d - BAND words ahead
    score = np.where(offsets >= BAND, (BAND - offsets) * LOSS, -(size + BAND) * LOSS).astype(np.int32) + np.zeros((len(pairs), 1), np.int32)
    best, ends, every = np.zeros(len(pairs), np.int32), np.zeros((len(pairs), 2), int), np.arange(len(pairs))
    for i in range(size):
        step = score + np.where(own[:, i : i + 1] == other[:, i : i + 2 * BAND + 1], GAIN, -LOSS)
        step[:, :-1] = np.maximum(step[:, :-1], score[:, 1:] - LOSS)
        score = np.maximum.accumulate(step + offsets * LOSS, axis=1) - offsets * LOSS
        at = score.argmax(1)
        better = score[every, at] > best
        best[better] = score[every, at][better]
        ends[better] = np.stack([np.full(len(at), i + 1), i + 1 + at - BAND], 1)[better]
    return [(a, b) for a, b in ends.tolist()]


def align(chains: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], min_common: float) -> list[tuple[int, int, int, int, int, float]]:
    """Passages around chains, each given by two texts and its places in both.

    Each comes with its chain's number, its ends in both texts, and the share of its
    words that the two have in common. Where that is below ``min_common``, the chain
    is parted at its worst gap, as two passages may stand near each other.
    """
    found, waiting = [], []
    for i, (own, other, at, to) in enumerate(chains):
        same = np.array([common_words(own[a:b], other[c:d]) for a, b, c, d in zip(at, at[1:], to, to[1:])], int)
        waiting.append((i, at, to, same))
    while waiting:
        sides = []
        for i, at, to, _ in waiting:
            own, other = chains[i][:2]
            sides.append((own[max(at[0] - MARGIN, 0) : at[0]][::-1], other[max(to[0] - MARGIN, 0) : to[0]][::-1]))
            sides.append((own[at[-1] : at[-1] + MARGIN], other[to[-1] : to[-1] + MARGIN]))
        ends, parted = extensions(sides), []
        for k, (i, at, to, same) in enumerate(waiting):
            (a, c), (b, d) = ends[2 * k : 2 * k + 2]
            outer = sum(common_words(x[:m], y[:n]) for (x, y), (m, n) in zip(sides[2 * k : 2 * k + 2], ends[2 * k : 2 * k + 2]))
            start, end, from_, upto = int(at[0]) - a, int(at[-1]) + b, int(to[0]) - c, int(to[-1]) + d
            common = (outer + int(same.sum())) / max(end - start, upto - from_, 1)
            found.append((i, start, end, from_, upto, common))
            loss = np.maximum(np.diff(at), np.diff(to)) - same
            if common < min_common and len(loss) and loss.max() >= PART_LOSS:
                cut = int(loss.argmax()) + 1
                parted += [(i, at[:cut], to[:cut], same[: cut - 1]), (i, at[cut:], to[cut:], same[cut:])]
        waiting = parted
    return found


def shared_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50, min_common: float = 0.8
) -> DataFrame:
    """``id, start_word, end_word, first_id, first_start, first_end, common`` of every passage that an earlier document has.

    A passage has ``min_words`` words or more, of which both texts share at least
    ``min_common``; ``common`` is that share. Earlier means a smaller id, and ids
    are whole numbers. Words count from 0, the end being the word after the last.
    Every word of a passage that an earlier document has word for word is listed.
    Overlapping passages may be listed, as parts of a text can come from different
    documents. Null and short texts have none, rows with a null id are passed over,
    and rows that share an id are aligned each in turn. Passages that repeat within
    one document only are not listed.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), text_bytes(text_column).alias("text"))

    def seed_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch.id.to_numpy()
            for words, sizes in groups_of_word_ids(batch.text):
                own, ids = ids[: len(sizes)], ids[len(sizes) :]
                owner, at, seed, first = seeds(words, sizes)
                yield pd.DataFrame({"id": own[owner], "at": at, "seed": seed, "first": first})

    def chain_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for id_, at, first_id, first_at in batch.itertuples(index=False):
                order = np.lexsort((at, first_id))
                order = order[first_id[order] < id_]
                for part in np.split(order, np.flatnonzero(np.diff(first_id[order])) + 1):
                    if len(part) < 2 or at[part[-1]] - at[part[0]] + SEED_WORDS < CHAIN_WORDS:
                        continue
                    own, other = at[part], first_at[part]
                    for found in chain(own, other):
                        if own[found[-1]] - own[found[0]] + SEED_WORDS >= CHAIN_WORDS:
                            rows.append((id_, first_id[part[0]], own[found], other[found]))
            yield pd.DataFrame(rows, columns=["id", "first_id", "own_at", "first_at"])

    def patch_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, ats, places, firsts = [], [], [], []
            for id_, at, first_id, first_at in batch.itertuples(index=False):
                earlier = np.flatnonzero(first_id < id_)
                if not len(earlier) or at[earlier[-1]] - at[earlier[0]] < min_words - PIECE_GAP - SEED_WORDS:
                    continue
                chosen = earlier[patchwork(at[earlier], first_id[earlier], min_words)]
                if not len(chosen):
                    continue
                # a seed's first place stands for the seed
                place = mix(mix(first_id[chosen].astype(np.uint64)) + first_at[chosen].astype(np.uint64)).view(np.int64)
                first = np.zeros(len(chosen), bool)
                first[np.unique(place, return_index=True)[1]] = True
                for column, values in zip((ids, ats, places, firsts), (np.full(len(chosen), id_), at[chosen], place, first)):
                    column.append(values)
            if ids:
                yield pd.DataFrame({"id": np.concatenate(ids), "at": np.concatenate(ats), "place": np.concatenate(places), "first": np.concatenate(firsts)})

    def word_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = []
            for ids, sizes in groups_of_word_ids(batch.text):
                # two bytes a word are enough to tell neighbours apart
                short, ends = (ids >> np.uint64(48)).astype("<u2").tobytes(), (2 * np.cumsum(sizes)).tolist()
                words += [short[a:b] for a, b in zip([0, *ends], ends)]
            yield pd.DataFrame({"id": batch.id, "words": words})

    def passage_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                rows, chains = [], []
                for row in batch[begin : begin + 1000].itertuples(index=False):
                    own, other = np.frombuffer(row.own, "<u2"), np.frombuffer(row.first, "<u2")
                    if row.own_at[-1] - row.own_skip < len(own) and row.first_at[-1] - row.first_skip < len(other):
                        rows.append(row)
                        chains.append((own, other, row.own_at - row.own_skip, row.first_at - row.first_skip))
                passages = []
                for i, start, end, from_, upto, same in align(chains, min_common):
                    row = rows[i]
                    passages.append((row.id, start + row.own_skip, end + row.own_skip, row.first_id, from_ + row.first_skip, upto + row.first_skip, same))
                yield pd.DataFrame(passages, columns=["id", "start_word", "end_word", "first_id", "first_start", "first_end", "common"])

    def stretch_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for id_, at, words in batch.itertuples(index=False):
                parts = [(a, words[2 * a : 2 * b]) for a, b in stretches(at) if min(b, len(words) // 2) - a >= min_words]
                if parts:
                    rows.append((id_, *map(list, zip(*parts))))
            yield pd.DataFrame(rows, columns=["id", "starts", "parts"])

    def run_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            group = batch.parts.map(lambda parts: sum(map(len, parts))).cumsum() // GROUP_BYTES
            for _, texts in batch.groupby(group):
                parts, starts = [*itertools.chain.from_iterable(texts.parts)], np.concatenate([*texts.starts])
                place, part, at = windows(np.array([len(words) // 2 for words in parts]), min_words)
                runs = run_hashes(np.frombuffer(b"".join(parts), "<u2"), min_words)[place]
                owner = np.repeat(np.arange(len(texts)), texts.parts.map(len))[part]
                at = (at + starts[part]).astype(np.int32)
                yield pd.DataFrame({"id": texts.id.to_numpy()[owner], "at": at, "run": runs, "first": first_ones(runs, owner)})

    def joined_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for id_, at, first_id, first_at, starts, ends in batch.itertuples(index=False):
                known = [] if starts is None else list(zip(starts.tolist(), ends.tolist()))
                rows += [(id_, *found, 1.0) for found in covering(joined(at, first_id, first_at, min_words), known)]
            yield pd.DataFrame(rows, columns=["id", "start_word", "end_word", "first_id", "first_start", "first_end", "common"])

    def with_first(found: DataFrame, key: str) -> tuple[DataFrame, Callable[[], None]]:
        """``found`` with the first document that has the same ``key``, and where; keys of one document only are left out.

        The function beside it deletes the files that the result is read from.
        """
        firsts = found.where("first").groupBy(key).agg(F.min("id").alias("first_id"), F.min_by("at", "id").alias("first_at"), F.max("id").alias("last_id"))
        # read back from files, the shared keys are shuffled for the join itself, where Spark can split a very common one
        firsts, delete = staged_for_now(firsts.where("first_id < last_id").drop("last_id"), f"shared-{key}s")
        return found.select("id", "at", key).join(firsts.hint("merge"), key), delete

    def by_document(linked: DataFrame) -> DataFrame:
        """A row per document with the places of its shared seeds, in order, and those they point to."""
        seeds = F.sort_array(F.collect_list(F.struct("at", "first_id", "first_at"))).alias("m")
        return linked.groupBy("id").agg(seeds).where(F.size("m") > 1).select("id", "m.at", "m.first_id", "m.first_at")

    found = texts.mapInPandas(seed_rows, "id long, at int, seed long, first boolean")
    # written before they are grouped, so that the seeds can go first
    places, delete_seeds = with_first(found, "seed")
    places, delete_places = staged_for_now(places.drop("seed"), "shared-places")
    delete_seeds()
    held = staged(by_document(places), "shared-by-document")
    delete_places()
    patches = staged(held.mapInPandas(patch_rows, "id long, at int, place long, first boolean"), "patchwork")
    linked = held.unionByName(by_document(with_first(patches, "place")[0].where("id > first_id")))
    chains = linked.mapInPandas(chain_rows, "id long, first_id long, own_at array<int>, first_at array<int>")
    words = texts.mapInPandas(word_rows, "id long, words binary")

    def cut(df: DataFrame, key: str, at: str, skip: str, part: str) -> DataFrame:
        """Add the words around a chain in the document named by ``key``."""
        start = F.greatest(F.col(at)[0] - MARGIN, F.lit(0))
        length = F.element_at(at, -1) + MARGIN - F.col(skip)
        piece = F.substring("words", F.col(skip) * 2 + 1, length * 2)
        joined = df.withColumn(skip, start).join(words.withColumnRenamed("id", "own_id"), F.col(key) == F.col("own_id"))
        return joined.withColumn(part, piece).drop("words", "own_id")

    near = cut(cut(chains, "id", "own_at", "own_skip", "own"), "first_id", "first_at", "first_skip", "first")
    kinds = "id long, start_word int, end_word int, first_id long, first_start int, first_end int, common double"
    passages = near.mapInPandas(passage_rows, kinds)
    passages = passages.where((F.col("end_word") - F.col("start_word") >= min_words) & (F.col("common") >= min_common)).distinct()
    passages = staged(passages, "aligned")

    shared = held.select("id", "at").join(words, "id").mapInPandas(stretch_rows, "id long, starts array<int>, parts array<binary>")
    runs = staged(shared, "stretches").mapInPandas(run_rows, "id long, at int, run long, first boolean")
    same = with_first(runs, "run")[0].where("id > first_id").groupBy("id").agg(F.collect_list(F.struct("at", "first_id", "first_at")).alias("m"))
    known = passages.groupBy(F.col("id").alias("own_id")).agg(F.collect_list("start_word").alias("starts"), F.collect_list("end_word").alias("ends"))
    same = same.join(known, F.col("id") == F.col("own_id"), "left").select("id", "m.at", "m.first_id", "m.first_at", "starts", "ends")
    return passages.unionByName(same.mapInPandas(joined_rows, kinds))


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans``, each from a start up to an end; the white space before a cut word goes too."""
    drop = np.zeros(max(end for _, end in spans) + 1, bool)
    for start, end in spans:
        drop[start:end] = True
    kept, at = [], 0
    for i, word in enumerate(WORD.finditer(text)):
        if i < len(drop) and drop[i]:
            at = word.end()
        else:
            kept.append(text[at : word.end()])
            at = word.end()
    return "".join(kept) + text[at:]


def remove_passages(docs: DataFrame, passages: DataFrame, id_column: str, text_column: str = "text") -> DataFrame:
    """``docs`` without the listed passages (``id, start_word, end_word``), and without documents of which no word is left.

    Documents without a listed passage are untouched, empty ones included.
    """

    @pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None or t is None else without_words(t, [(x["a"], x["b"]) for x in s]) for t, s in zip(texts, spans)], dtype=object)

    spans = passages.groupBy(F.col("id").alias("cut_id")).agg(F.collect_set(F.struct(F.col("start_word").alias("a"), F.col("end_word").alias("b"))).alias("cut_spans"))
    joined = docs.select(F.struct("*").alias("doc")).join(spans, F.col(f"doc.{id_column}") == F.col("cut_id"), "left")
    joined = joined.withColumn("cut_text", F.when(F.col("cut_spans").isNull(), F.col(f"doc.{text_column}")).otherwise(cut(f"doc.{text_column}", "cut_spans")))
    left = joined.where(F.col("cut_spans").isNull() | F.col("cut_text").rlike(WORD.pattern))
    return left.select(*[F.col("cut_text").alias(c) if c == text_column else F.col(f"doc.`{c}`") for c in docs.columns])
