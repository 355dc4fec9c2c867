"""SentencePiece encoding with the n best segmentations, and decoding.

A text becomes a lattice of vocabulary pieces.  A forward Viterbi pass finds the best score of every prefix.  Those
scores are an exact heuristic for an A-star search backwards from the end, which therefore yields whole segmentations
in the order of their scores without visiting worse ones.  No piece reaches across the start of a word or a line
break, so the lattice falls apart into short units; the n best of a text are combined from those of its units.

Texts are taken in portions of a few megabytes.  Each distinct unit of a portion is segmented once, and units of similar
length go through both passes together, as numpy arrays; nothing is kept from one portion to the next.

A segmentation scores the sum of its pieces' scores.  A character without a piece is spelled in bytes at a score
below that of every piece.  Decoding gives back the text exactly.

Defined cases: a null or empty text has no pieces and the one score 0; repeated rows are encoded each; an empty table
gives an empty result; with fewer than n segmentations all of them are listed.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
N_BEST = 3
UNKNOWN_PENALTY = 10.0
#: Text whose distinct units are segmented together, and the part of it whose result is put together at once.
PORTION_BYTES = 10_000_000
PART_BYTES = 1_000_000
DECODED_TEXTS = 500
#: Characters of the units that are segmented together; longer units than ``LONG_UNIT`` are segmented one by one.
GROUP_CHARS = 30_000
LONG_UNIT = 200
#: Codes from here on stand for characters without a piece.
SPELLED = 1 << 24

Segmentation = tuple[float, tuple[int, ...]]


class Segmented(NamedTuple):
    """The ``n`` best segmentations of some units: scores (units x n, -inf for none), and the ids of unit ``u``'s
    ``k``-th one: ``counts[u, k]`` of ``ids`` from ``starts[u, k]`` on."""

    scores: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + length - 1`` of each pair, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class Pieces:
    """The pieces of a model, also as a tree of their characters."""

    def __init__(self, model: bytes):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.names = [processor.id_to_piece(i) for i in range(len(processor))]
        self.byte_ids = {int(n[3:5], 16): i for i, n in enumerate(self.names) if processor.is_byte(i)}
        self.byte_values = {i: b for b, i in self.byte_ids.items()}
        special = {i for i in range(len(processor)) if processor.is_control(i) or processor.is_unknown(i)}
        self.pieces = {
            n: (i, processor.get_score(i))
            for i, n in enumerate(self.names)
            if i not in special and i not in self.byte_values and SPACE not in n.lstrip(SPACE)
        }
        self.longest = max(map(len, self.pieces))
        self.unknown = min(score for _, score in self.pieces.values()) - UNKNOWN_PENALTY
        nodes = {"": 0}
        for name in self.pieces:
            for end in range(1, len(name) + 1):
                nodes.setdefault(name[:end], len(nodes))
        edges = sorted(((nodes[name[:-1]] << 21) + ord(name[-1]), node) for name, node in nodes.items() if name)
        self.edges, self.children = (np.array(column, np.int64) for column in zip(*edges))
        self.first_node = np.full(0x110000, -1, np.int32)
        roots = self.edges < 1 << 21
        self.first_node[self.edges[roots]] = self.children[roots]
        self.node_piece, self.piece_score = np.full(len(nodes), -1, np.int64), np.zeros(len(self.names))
        for name, (piece, score) in self.pieces.items():
            self.node_piece[nodes[name]], self.piece_score[piece] = piece, score
        self.spellings = pa.array(
            [bytes([self.byte_values[i]]) if i in self.byte_values else n.encode() for i, n in enumerate(self.names)], pa.binary()
        )

    def arcs(self, unit: str) -> list[list[tuple[int, float, tuple[int, ...]]]]:
        """For each end position the pieces that end there: start, score and ids."""
        ending: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(len(unit) + 1)]
        for start in range(len(unit)):
            for end in range(start + 1, min(len(unit), start + self.longest) + 1):
                if piece := self.pieces.get(unit[start:end]):
                    ending[end].append((start, piece[1], (piece[0],)))
            if unit[start] not in self.pieces:
                spelled = tuple(self.byte_ids[b] for b in unit[start].encode("utf-8", "replace"))
                ending[start + 1].append((start, self.unknown, spelled))
        return ending

    def best_of_unit(self, unit: str, n: int) -> list[Segmentation]:
        """The ``n`` best segmentations of a unit, best first."""
        ending = self.arcs(unit)
        forward = [0.0]
        for end in range(1, len(unit) + 1):
            forward.append(max(forward[start] + score for start, score, _ in ending[end]))
        found: list[Segmentation] = []
        heap: list[tuple[float, int, int, float, tuple]] = [(-forward[-1], 0, len(unit), 0.0, ())]
        pushed = 0
        while heap and len(found) < n:
            _, _, at, behind, path = heapq.heappop(heap)
            if not at:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((behind, tuple(ids)))
                continue
            for start, score, piece in ending[at]:
                pushed += 1
                heapq.heappush(heap, (-(forward[start] + score + behind), pushed, start, score + behind, (piece, path)))
        return found

    def lattice(self, chars: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The codes of the pieces that end at each place (places x longest, -1 for none), longest piece first.

        A unit has one place more than characters.
        """
        unit = np.repeat(np.arange(len(lengths)), lengths)
        codes = np.full((len(chars) + len(lengths), self.longest), -1, np.int32)
        at = np.arange(len(chars))
        left = np.cumsum(lengths)[unit] - at
        node = self.first_node[chars]
        known = node >= 0
        single = np.where(known, self.node_piece[node], -1)
        codes[at + unit + 1, -1] = np.where(single < 0, SPELLED + chars, single)
        longer = known & (left > 1)
        at, node = at[longer], node[longer].astype(np.int64)
        for size in range(2, self.longest + 1):
            keys = (node << 21) + chars[at + size - 1]
            edge = np.minimum(np.searchsorted(self.edges, keys), len(self.edges) - 1)
            known = self.edges[edge] == keys
            at, node = at[known], self.children[edge[known]]
            piece = self.node_piece[node]
            ends = piece >= 0
            codes[(at + unit[at] + size)[ends], -size] = piece[ends]
            longer = left[at] > size
            at, node = at[longer], node[longer]
        return codes

    def best_of_group(self, chars: np.ndarray, lengths: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``best_of_unit`` for many units at once: scores (units x n), codes, and how many codes each one has."""
        codes = self.lattice(chars, lengths).ravel()
        arcs = np.flatnonzero(codes >= 0)
        codes, arc_end = codes[arcs], arcs // self.longest
        arc_start = arc_end - self.longest + arcs % self.longest
        arc_score = np.where(codes >= SPELLED, self.unknown, self.piece_score[np.where(codes >= SPELLED, 0, codes)])
        first = np.cumsum(lengths + 1) - lengths - 1
        last = first + lengths

        # Places at the same distance from the start of their units get their best scores at once.
        step = (arc_end - np.repeat(first, lengths + 1)[arc_end]).astype(np.int16)
        order = np.argsort(step, kind="stable")
        start, end, score = arc_start[order], arc_end[order], arc_score[order]
        heads = np.flatnonzero(np.diff(end, prepend=-1))
        cuts = np.searchsorted(step[order[heads]], np.arange(1, lengths.max() + 2))
        heads, forward = np.append(heads, len(order)), np.zeros(last[-1] + 1)
        for low, high in zip(cuts[:-1], cuts[1:]):
            run = slice(heads[low], heads[high])
            forward[end[heads[low:high]]] = np.maximum.reduceat(forward[start[run]] + score[run], heads[low:high] - heads[low])

        # Every other arc into a place of the best path makes one more segmentation, so the n - 1 least losses of such arcs
        # bound what is worth a visit.
        loss = forward[arc_end] - (forward[arc_start] + arc_score)
        chosen, on_path = np.zeros(len(forward), np.int64), np.zeros(len(forward), bool)
        best_arcs = np.flatnonzero(loss == 0)
        chosen[arc_end[best_arcs]] = best_arcs
        begin, at = first, last
        while len(at):
            on_path[at] = True
            at = arc_start[chosen[at]]
            begin, at = begin[at > begin], at[at > begin]
        aside = np.where(on_path[arc_end], loss, np.inf)
        aside[chosen[on_path]] = np.inf
        unit_arcs = np.searchsorted(arc_end, first)
        per_unit = np.diff(np.append(unit_arcs, len(arcs)))
        bound = np.zeros(len(lengths))
        for _ in range(n - 1):
            bound = np.minimum.reduceat(aside, unit_arcs)
            aside[aside == np.repeat(bound, per_unit)] = np.inf
        bound += 1e-6 * (1 + np.abs(forward[last]))  # for rounded sums
        near = loss <= np.repeat(bound, per_unit)
        arc_start, arc_score, arc_code = arc_start[near], arc_score[near], codes[near]
        arc_count = np.bincount(arc_end[near], minlength=len(forward))
        arc_first = np.cumsum(arc_count) - arc_count

        # One queue a unit, in the order of arrival, so that the first of several equal entries is taken.  An entry is the
        # arc it came by and the entry before it; entry 0 is the end of the unit.
        units, width = len(lengths), 32
        cost, behind = np.full((units, width), np.inf), np.zeros((units, width))
        came_by, parent = (np.zeros((units, width), np.int32) for _ in range(2))
        cost[:, 0] = -forward[last]
        size, found = np.ones(units, np.int64), np.zeros(units, np.int64)
        best, goal = np.full((units, n), -np.inf), np.zeros((units, n), np.int64)
        active = np.arange(units)
        while len(active):
            entry = cost[active, : size[active].max()].argmin(axis=1)
            flat = active * width + entry
            left = cost.ravel()[flat] < np.inf
            active, entry, flat = active[left], entry[left], flat[left]
            cost.ravel()[flat] = np.inf
            at = np.where(entry > 0, arc_start[came_by.ravel()[flat]], last[active])
            score, done = behind.ravel()[flat], at == first[active]
            ended = active[done]
            best[ended, found[ended]], goal[ended, found[ended]] = score[done], entry[done]
            found[ended] += 1
            row, at, score, entry = active[~done], at[~done], score[~done], entry[~done]
            count = arc_count[at]
            if len(row) and (size[row] + count).max() > width:
                more = ((0, 0), (0, max(width, self.longest)))
                cost = np.pad(cost, more, constant_values=np.inf)
                behind, came_by, parent = (np.pad(a, more) for a in (behind, came_by, parent))
                width = cost.shape[1]
            arc, flat = ranges(arc_first[at], count), ranges(row * width + size[row], count)
            size[row] += count
            total = arc_score[arc] + np.repeat(score, count)
            cost.ravel()[flat], behind.ravel()[flat] = -(forward[arc_start[arc]] + total), total
            came_by.ravel()[flat], parent.ravel()[flat] = arc, np.repeat(entry, count)
            active = active[found[active] < n]

        row, at = np.repeat(np.arange(units), n), np.where(best > -np.inf, goal, 0).ravel()
        steps = []
        while at.any():
            steps.append(np.where(at > 0, arc_code[came_by[row, at]], -1))
            at = parent[row, at]
        path = np.stack(steps, axis=1)
        return best, path[path >= 0], (path >= 0).sum(axis=1)

    def spelled(self, codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids for codes, with characters that have no piece in bytes, and the new counts."""
        rare = np.flatnonzero(codes >= SPELLED)
        if not len(rare):
            return codes, counts
        spelling = [[self.byte_ids[b] for b in chr(c).encode()] for c in (codes[rare] - SPELLED).tolist()]
        sizes = np.ones(len(codes), np.int64)
        sizes[rare] = [len(s) for s in spelling]
        ids, ends = np.repeat(codes, sizes), np.concatenate(([0], np.cumsum(sizes)))
        ids[ids >= SPELLED] = np.concatenate(spelling)
        return ids, np.diff(ends[np.concatenate(([0], np.cumsum(counts)))])

    def best_of_units(self, units: pa.Array, n: int) -> Segmented:
        """The ``n`` best segmentations of each unit."""
        lengths = pc.utf8_length(units).to_numpy().astype(np.int64)
        order = np.argsort(lengths, kind="stable")
        ordered, sizes = units.take(pa.array(order)), lengths[order]
        usual = int(np.searchsorted(sizes, LONG_UNIT, side="right"))
        ends = np.cumsum(sizes)
        offsets, text = np.frombuffer(ordered.buffers()[1] or b"", np.int64), ordered.buffers()[2]
        scores, ids, counts = [np.zeros((0, n))], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        start = 0
        while start < usual:
            end = min(usual, max(start + 1, int(np.searchsorted(ends, ends[start] + GROUP_CHARS))))
            group = str(memoryview(text)[offsets[start] : offsets[end]], "utf-8")
            chars = np.frombuffer(group.encode("utf-32-le"), np.uint32).astype(np.int64)
            best, codes, count = self.best_of_group(chars, sizes[start:end], n)
            codes, count = self.spelled(codes, count)
            scores.append(best)
            ids.append(codes.astype(np.int32))
            counts.append(count)
            start = end
        for unit in ordered[usual:].to_pylist():
            found = self.best_of_unit(unit, n)
            missing = n - len(found)
            scores.append(np.array([[s for s, _ in found] + [-np.inf] * missing]))
            ids += [np.array(i, np.int32) for _, i in found]
            counts.append(np.array([len(i) for _, i in found] + [0] * missing))
        rank, count = np.argsort(order), np.concatenate(counts)
        starts = (np.cumsum(count) - count).reshape(-1, n)[rank]
        return Segmented(np.concatenate(scores)[rank], np.concatenate(ids), starts, count.reshape(-1, n)[rank])

    def encode_parts(self, parts: list[pa.Array], n: int = N_BEST) -> Iterator[list[list[tuple[float, np.ndarray]]]]:
        """For each part the ``n`` best segmentations of its whole texts, best first."""
        split = [split_units(texts) for texts in parts]
        coded = pa.concat_arrays([units.cast(pa.large_string()) for units, _ in split]).dictionary_encode()
        known, codes = self.best_of_units(coded.dictionary, n), coded.indices.to_numpy().astype(np.int64)
        ends = np.cumsum([len(units) for units, _ in split])
        for (units, starts), end in zip(split, ends):  # a part of empty texts has no units
            yield join_units(known, codes[end - len(units): end], starts, n)

    def encode(self, text: str, n: int = N_BEST) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a whole text, best first."""
        return [(score, ids.tolist()) for score, ids in next(self.encode_parts([pa.array([text])], n))[0]]

    def decode_lists(self, lists: pa.ListArray) -> list[str]:
        """The texts that lists of pieces spell; a null list spells an empty text."""
        ends = lists.offsets
        spelled = pa.ListArray.from_arrays(pc.subtract(ends, ends[0]), self.spellings.take(lists.flatten()))
        return [text.decode("utf-8", "replace").replace(SPACE, " ")[1:] for text in pc.binary_join(spelled, b"").to_pylist()]

    def decode(self, ids: list[int]) -> str:
        """The text that the pieces spell."""
        return self.decode_lists(pa.array([ids], pa.list_(pa.int32())))[0]


def join_units(known: Segmented, codes: np.ndarray, starts: np.ndarray, n: int) -> list[list[tuple[float, np.ndarray]]]:
    """The ``n`` best segmentations of texts from those of their units; text ``i`` has the units
    ``codes[starts[i]:starts[i + 1]]``."""
    first, count = known.starts[codes, 0], known.counts[codes, 0]
    best, ends = known.ids[ranges(first, count)], np.concatenate(([0], np.cumsum(count)))
    losses = (known.scores[:, :1] - known.scores[:, 1:])[codes]
    top = known.scores[codes, 0]
    found = []
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        total, ways = float(top[start:end].sum()), []
        for loss, changed in least_losses(losses[start:end], n):
            parts, at = [], ends[start]
            for unit, k in sorted(changed.items()):
                other = known.starts[codes[start + unit], k]
                count = known.counts[codes[start + unit], k]
                parts += [best[at : ends[start + unit]], known.ids[other : other + count]]
                at = ends[start + unit + 1]
            ways.append((total - loss, np.concatenate([*parts, best[at : ends[end]]])))
        found.append(ways)
    return found


def split_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Units (blanks with the word after them, or a single line break) and where those of each text start.

    A blank stands before the first word; a null or empty text has no units.
    """
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    blank, nothing = (pa.scalar(s, pa.large_string()) for s in (SPACE, ""))
    marked = pc.binary_join_element_wise(blank, pc.replace_substring(filled, " ", SPACE), nothing)
    marked = pc.if_else(pc.equal(filled, ""), filled, marked)
    offsets = np.frombuffer(marked.buffers()[1], np.int64)[marked.offset : marked.offset + len(marked) + 1]
    if offsets[-1] == offsets[0]:
        return pa.array([], pa.large_string()), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(marked.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    mark = [np.uint8(b) for b in SPACE.encode()]
    blank = np.zeros(len(data) + 3, bool)  # whether a blank ends before a byte
    blank[3:-2] = (data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2])
    line = data == ord("\n")
    begins = line | (blank[3:] & ~blank[:-3])
    begins[1:] |= line[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    places = np.append(np.flatnonzero(begins), len(data))
    units = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data.copy()))
    return units, np.searchsorted(places, offsets)


def least_losses(losses: np.ndarray, n: int) -> list[tuple[float, dict[int, int]]]:
    """The ``n`` cheapest ways to choose a segmentation of each unit: loss, and the units that differ from the best.

    ``losses`` has a row for each unit and a column for each of its other segmentations.  Only the ``n - 1`` smallest
    single losses can be part of the ways.
    """
    single = losses.ravel().copy()
    best: list[tuple[float, dict[int, int]]] = [(0.0, {})]
    for _ in range(min(n - 1, len(single))):
        place = int(single.argmin())
        loss = float(single[place])
        if loss == np.inf:
            break
        single[place] = np.inf
        at, k = divmod(place, n - 1)
        best += [(total + loss, changed | {at: k + 1}) for total, changed in best if at not in changed]
    return heapq.nsmallest(n, best, key=lambda b: b[0])


@lru_cache(maxsize=1)
def pieces_of(model: bytes) -> Pieces:
    """Kept by the Python worker for later tasks."""
    return Pieces(model)


def portions(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Smaller batches with about ``size`` bytes of text (the second column) each."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // size)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def _shared_model(df: DataFrame, tokenizer_dir: str | None) -> Broadcast:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(ids))


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None, n: int = N_BEST) -> DataFrame:
    """Best segmentation of every text (``ids``); ids and scores of its ``n`` best ones (``n_best_ids``, ``scores``)."""
    model = _shared_model(docs, tokenizer_dir)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model.value)
        for portion in portions(batches, PORTION_BYTES):
            parts = list(portions([portion], PART_BYTES))
            for part, found in zip(parts, pieces.encode_parts([p.column(1) for p in parts], n)):
                columns = [
                    part.column(0),
                    pa.array([len(best[0][1]) for best in found], pa.int64()),
                    _lists([best[0][1] for best in found]),
                    pa.array([[score for score, _ in best] for best in found], pa.list_(pa.float64())),
                    pa.ListArray.from_arrays(
                        np.cumsum([0, *map(len, found)], dtype=np.int32), _lists([ids for best in found for _, ids in best])
                    ),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_pieces", "ids", "scores", "n_best_ids"])

    schema = "doc_id long, n_pieces long, ids array<int>, scores array<double>, n_best_ids array<array<int>>"
    # One row group of a file is read by one task, however many texts it holds.
    even = docs.select(F.col("doc_id").cast("long"), "text").hint("rebalance")
    return even.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the column ``text``, spelled by the pieces in the column ``ids``."""
    model = _shared_model(encoded, tokenizer_dir)

    @F.arrow_udf("string")
    def spell(lists: pa.Array) -> pa.Array:
        pieces = pieces_of(model.value)
        parts = [lists.slice(start, DECODED_TEXTS) for start in range(0, len(lists), DECODED_TEXTS)]
        return pa.concat_arrays([pa.array([], pa.string()), *[pa.array(pieces.decode_lists(part), pa.string()) for part in parts]])

    return encoded.withColumn(text, spell(F.col(ids)))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table as SentencePiece ids, and the texts decoded from them."""
    return decode_documents(encode_documents(read_table(spark, folder, "documents")))
