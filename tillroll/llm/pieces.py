"""SentencePiece encoding by a Viterbi search that numpy runs over many words at once, and decoding."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import text_slices

#: Stands for a blank in pieces.
BLANK = "▁"
#: Encoded words that a task remembers.
REMEMBERED = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: A key times the factor, shifted, is its place in a table of marks.
_SPREAD, _SHIFT = np.uint64(0xD6E8FEB86659FD93), np.uint64(44)


def _substring_keys(codes: np.ndarray, first: int, last: int, end: int) -> np.ndarray:
    """Keys of the substrings [i, end) of each row for i from first to last, from the rows' running sums."""
    starts = np.arange(first, last)
    with np.errstate(over="ignore"):
        inverse = _INVERSE ** starts.astype(np.uint64)
        return (codes[:, end : end + 1] - codes[:, first:last]) * inverse


def _running_sums(words: Sequence[str]) -> np.ndarray:
    """For words of equal length: the running sums of code point times power, from which every substring's key follows."""
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(len(words), -1)
    powers = _BASE ** np.arange(letters.shape[1], dtype=np.uint64)
    sums = np.zeros((len(words), letters.shape[1] + 1), dtype=np.uint64)
    np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * powers, axis=1, out=sums[:, 1:])
    return sums


def _joined(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen stretches of the values, one after another, and where each ends; stretch i is values[ends[i] : ends[i + 1]]."""
    starts = ends[chosen]
    lengths = ends[chosen + 1] - starts
    stops = np.cumsum(lengths)
    return values[np.arange(lengths.sum()) + np.repeat(starts - stops + lengths, lengths)], stops


def _linked(pieces: Iterable[str]) -> set[str]:
    """The largest set of characters that pieces link with each other and, but for blanks, with no others."""
    groups: dict[str, set[str]] = {}
    for piece in pieces:
        letters = set(piece) - {BLANK}
        if any(not letters <= groups.get(letter, set()) for letter in letters):
            group = letters.union(*(groups.get(letter, set()) for letter in letters))
            groups.update(dict.fromkeys(group, group))
    return max(groups.values(), key=len)


class PieceEncoder:
    """Pieces and scores of a SentencePiece model; encodes to the pieces with the greatest total score."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        spelled = {i: bytes((byte,)) for byte, i in self.byte_ids.items()}
        self.spelled = [spelled.get(i, piece.encode()) for i, piece in enumerate(self.pieces)]
        self.letters = np.frombuffer(b"".join(self.spelled), dtype=np.uint8)
        self.letter_ends = np.cumsum([0, *map(len, self.spelled)])
        self.unknown = model.unk_id()
        # No piece crosses the chunks that texts are cut into: runs of letters or of other signs, with the blanks before them.
        letters = "".join(map(re.escape, sorted(_linked(self.pieces[i] for i in plain))))
        self.chunks = re.compile(f"{BLANK}*[{letters}]+|{BLANK}*[^{letters}{BLANK}]+|{BLANK}+")
        self.longest = max(len(self.pieces[i]) for i in plain)
        by_length = defaultdict(list)
        for i in plain:
            by_length[len(self.pieces[i])].append(i)
        keys = [_substring_keys(_running_sums([self.pieces[i] for i in same]), 0, 1, n)[:, 0] for n, same in by_length.items()]
        found = np.concatenate(keys)
        order = np.argsort(found)
        self.keys = found[order]
        self.ids = np.concatenate([np.array(same) for same in by_length.values()])[order]
        self.scores = np.array([model.get_score(int(i)) for i in self.ids])
        # Most substrings that are no piece fall on a place without a mark and need no search.
        self.marks = np.zeros(1 << 20, dtype=bool)
        self.marks[(self.keys * _SPREAD) >> _SHIFT] = True
        self.missing = self.scores.min() - 10.0
        self._forget()

    def _forget(self) -> None:
        """Start with no chunk known: chunk number i has the ids from known_ends[i] to known_ends[i + 1] in known_ids."""
        self.known: dict[str, int] = {}
        self.known_ids, self.known_ends = array("i"), array("q", [0])

    def _search(self, words: list[str]) -> None:
        """Encode distinct words of equal length together."""
        sums = _running_sums(words)
        length = sums.shape[1] - 1
        best = np.zeros((len(words), length + 1))
        back, piece = np.zeros((len(words), length + 1), dtype=np.int64), np.zeros((len(words), length + 1), dtype=np.int64)
        rows = np.arange(len(words))
        for end in range(1, length + 1):
            first = max(0, end - self.longest)
            keys = _substring_keys(sums, first, end, end)
            hit = self.marks[(keys * _SPREAD) >> _SHIFT]
            likely = keys[hit]
            found = np.minimum(np.searchsorted(self.keys, likely), len(self.keys) - 1)
            at = np.zeros(keys.shape, dtype=np.int64)
            at[hit] = found
            hit[hit] = self.keys[found] == likely
            scores = np.where(hit, self.scores[at], -np.inf)
            scores[:, -1] = np.where(hit[:, -1], scores[:, -1], self.missing)
            totals = best[:, first:end] + scores
            choice = totals.argmax(axis=1)
            best[:, end] = totals[rows, choice]
            back[:, end] = choice + first
            piece[:, end] = np.where(hit[rows, choice], self.ids[at[rows, choice]], -1)
        for word, starts, ids in zip(words, back.tolist(), piece.tolist(), strict=True):
            path: list[int] = []
            end = length
            while end:
                if ids[end] >= 0:
                    path.append(ids[end])
                else:
                    path += [self.byte_ids.get(b, self.unknown) for b in reversed(word[starts[end] : end].encode("utf-8", "replace"))]
                end = starts[end]
            self.known[word] = len(self.known)
            self.known_ids.extend(reversed(path))
            self.known_ends.append(len(self.known_ids))

    def encode_together(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the places between the texts, from 0 on; an empty text has no ids."""
        chunks = [self.chunks.findall(BLANK + text.replace(" ", BLANK)) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self._forget()
        same = defaultdict(list)
        for chunk in set().union(*chunks) - self.known.keys():
            same[len(chunk)].append(chunk)
        for length, words in same.items():
            step = max(1, 200_000 // length)
            for start in range(0, len(words), step):
                self._search(words[start : start + step])
        counts = np.cumsum([0, *map(len, chunks)])
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(chunks)), dtype=np.int64, count=counts[-1])
        ids, stops = _joined(np.array(self.known_ids, dtype=np.int32), np.array(self.known_ends), numbers)
        return ids, np.concatenate([[0], stops])[counts]

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """Ids of each text; an empty text has none."""
        ids, ends = self.encode_together(texts)
        return [ids[a:b].tolist() for a, b in pairwise(ends)]

    def decode_together(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of ids that stand one after another; runs of byte pieces are read as UTF-8."""
        letters, stops = _joined(self.letters, self.letter_ends, ids)
        spelled = letters.tobytes()
        return [spelled[a:b].decode("utf-8", "replace").replace(BLANK, " ")[1:] for a, b in pairwise(np.concatenate([[0], stops])[ends])]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of the ids."""
        return self.decode_together(np.array(ids, dtype=np.int64), np.array([0, len(ids)]))[0]


_encoders: dict[str, PieceEncoder] = {}


def load_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, read once per process."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def encode_documents(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, n_pieces, ids_crc32, round_trip, ids, decoded) of each document's whole text.

    ids are the text's pieces in order, and decoded is the text that they spell.  ids_crc32 is the CRC-32 of the ids as little-endian unsigned 32-bit numbers; round_trip tells whether
    decoding gives the text back, which fails only where it holds the blank sign itself.  Null counts as empty.
    The model defaults to piece_bpe_32k.model in TOKENIZER_DIR.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path)
        for rows, data, offsets in text_slices(batches):
            content = data.tobytes()
            texts = [content[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            ids, ends = encoder.encode_together(texts)
            numbers = ids.astype("<u4")
            sums = [zlib.crc32(numbers[a:b]) for a, b in pairwise(ends)]
            decoded = encoder.decode_together(ids, ends)
            same = [spelled == text for spelled, text in zip(decoded, texts, strict=True)]
            columns = [rows.column("doc_id"), pa.array(np.diff(ends)), pa.array(sums), pa.array(same)]
            columns += [pa.ListArray.from_arrays(ends.astype(np.int32), ids), pa.array(decoded, type=pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_pieces", "ids_crc32", "round_trip", "ids", "decoded"])

    schema = "doc_id long, n_pieces long, ids_crc32 long, round_trip boolean, ids array<int>, decoded string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)
