"""Fast token ids for whole texts from the ``tokenizers`` library.

Both supported vocabularies split a text before merging, and never across a
space that a non-space follows.  Texts are therefore cut there, every distinct
piece is encoded once, and the ids are put together with array operations.
They also split between a word and the punctuation or line break after it, so
that a word is encoded once whatever follows it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 2
# A worker forgets its pieces beyond this count; they are then encoded again.
KNOWN_PIECES = 1_000_000
SLICE_CHARS = 8_000_000
# New pieces that one call of the library encodes.
JOINED_PIECES = 50
WORD_END, SPACE_BEFORE = "</w>", "Ġ"
SPACE_RUN = re.compile(r" (?:\s|$)")
# A space and Latin letters, up to the end or an ASCII character that is no letter or digit.  Other characters may
# combine with the letter before them.
WORD = re.compile(r" [A-Za-zÀ-ÖØ-öø-ɏ]+(?=[\x00-/:-@\[-`{-\x7F]|\Z)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the setting TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _strings(words: pa.StringArray) -> list[str]:
    """The words as Python strings, cut from one joined string: much faster than one at a time."""
    found = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py().split(" ")
    return found if len(found) == len(words) else words.to_pylist()  # some word has a space in it


class PieceTokenizer:
    """Encodes lists of texts; equal to encoding each text whole, plus the end id."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}
        # A vocabulary marks either the last token of a word or the space before the first.
        vocabulary = self._tokenizer.get_vocab()
        self._marks_ends = any(t.endswith(WORD_END) for t in vocabulary)
        self._cuts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._cuts_word[[i for t, i in vocabulary.items()
                         if (t.endswith(WORD_END) if self._marks_ends else t.startswith(SPACE_BEFORE))]] = True

    def _pieces(self, texts: list[str]) -> pa.ListArray:
        """Each text cut at single spaces; a text with a special token stays whole."""
        pieces = pc.split_pattern(pa.array(texts, pa.string()), " ")
        special = [i for i, t in enumerate(texts) if any(s in t for s in self._special)]
        # A space before another white space, or at the end, belongs to the run it stands in.
        runs = [i for i, t in enumerate(texts) if SPACE_RUN.search(t)]
        if not special and not runs:
            return pieces
        own = {i: re.split(r" (?=\S)", texts[i]) for i in runs} | {i: [texts[i]] for i in special}
        place = np.arange(len(texts))
        place[list(own)] = len(texts) + np.arange(len(own))
        return pa.concat_arrays([pieces, pa.array(list(own.values()), pieces.type)]).take(pa.array(place))

    def _encode(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, from one call with a special token between the pieces."""
        mark = self._special[0] if self._special else ""
        ids = np.array(self._tokenizer.encode_batch_fast([mark.join(pieces)], add_special_tokens=False)[0].ids, "<u4")
        if len(pieces) == 1:
            return [ids.tobytes()]
        cuts = np.flatnonzero(ids == self._tokenizer.token_to_id(mark)) if mark else []
        if len(cuts) != len(pieces) - 1:  # a piece holds the special token itself
            return [found for p in pieces for found in self._encode([p])]
        data, stops = ids.tobytes(), (4 * cuts).tolist()
        return [data[a:b] for a, b in zip([0, *(c + 4 for c in stops)], [*stops, len(data)])]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of pieces that :data:`WORD` matches whole; the ids themselves tell where a word begins."""
        ids = np.array(self._tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, "<u4")
        cuts = np.flatnonzero(self._cuts_word[ids]) + self._marks_ends
        if len(cuts) != len(words):
            return self._encode(words)
        data, cuts = ids.tobytes(), (4 * cuts).tolist()
        cuts = [0, *cuts] if self._marks_ends else [*cuts, len(data)]
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, new: list[str], encode: Callable[[list[str]], list[bytes]]) -> None:
        for at in range(0, len(new), JOINED_PIECES):
            part = new[at:at + JOINED_PIECES]
            self._known.update(zip(part, encode(part)))

    def _ids(self, pieces: list[str]) -> list[bytes]:
        if len(self._known) > KNOWN_PIECES:
            self._known.clear()
        known = self._known
        words, others = {}, {}
        places, heads, rests = [], [], []
        for i, piece in enumerate(pieces):
            if piece in known:
                continue
            word = WORD.match(piece)
            if word is None:
                others[piece] = None
            elif word.end() == len(piece):
                words[piece] = None
            else:
                head, rest = word[0], piece[word.end():]
                places.append(i)
                heads.append(head)
                rests.append(rest)
                if head not in known:
                    words[head] = None
                if rest not in known:
                    others[rest] = None
        self._learn(list(words), self._encode_words)
        self._learn(list(others), self._encode)
        found = [known.get(p) for p in pieces]
        for i, head, rest in zip(places, heads, rests):
            found[i] = known[head] + known[rest]
        for new in (words, others):
            for p in new:
                if len(p) > 64:  # long pieces hardly come again
                    known.pop(p, None)
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text ends."""
        split = self._pieces(texts)
        counts = split.value_lengths().to_numpy().astype(np.int64)
        ends = np.cumsum(counts)
        flat = split.flatten().dictionary_encode()
        codes, words = flat.indices.to_numpy().astype(np.int64), _strings(flat.dictionary)
        # The first piece of a text has no space before it, the others have one.
        firsts, place = np.unique(codes[ends - counts], return_inverse=True)
        codes[ends - counts] = len(words) + place
        table = self._ids([" " + w for w in words] + [words[i] for i in firsts]) + [np.array([END_ID], "<u4").tobytes()]
        codes = np.insert(codes, ends, len(table) - 1)

        joined = pa.array(table, pa.large_binary()).take(pa.array(codes))
        _, offsets, data = joined.buffers()
        stops = np.frombuffer(offsets, np.int64, len(codes) + 1)[1:] // 4
        return np.frombuffer(data, "<u4", stops[-1]), stops[ends + np.arange(len(texts))]


_loaded: dict[str, PieceTokenizer] = {}


def tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer per worker process."""
    if path not in _loaded:
        _loaded[path] = PieceTokenizer(path)
    return _loaded[path]


def encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """(doc ids, token ids, ends) for slices of (doc_id, text) batches; NULL texts are empty."""
    coder = tokenizer(path)
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1)
        begin, size, part = 0, 0, []
        for i, text in enumerate(texts):
            part.append(text.as_py() or "")
            size += len(part[-1])
            if size >= SLICE_CHARS or i == len(ids) - 1:
                yield ids[begin:i + 1], *coder.encode(part)
                begin, size, part = i + 1, 0, []
