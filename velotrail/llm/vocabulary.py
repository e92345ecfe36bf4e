"""Token ids by a tokenizer file, for the operators that pack and store them.

Text is cut into words, each with the one space or line break before it. The
tokenizer never joins characters across such a cut, so a word's ids are the
same wherever it stands, and frequent words are encoded once per Python worker.
A text with any other white space goes to the tokenizer whole, or in segments.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from velotrail.llm.shared import process_cache, read_bytes, segments

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# White space other than single spaces and line breaks between words. Searching for
# each in turn is several times faster than one regular expression.
_UNEVEN = ["  ", " \n", "\n ", "\n\n", *(chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n")]


class WordEncoder:
    """Encodes texts to numpy arrays of ids, remembering up to ``keep`` words."""

    def __init__(self, definition: bytes, keep: int = 400_000):
        self.tokenizer = Tokenizer.from_str(definition.decode("utf-8"))
        self.tokenizer.encode_special_tokens = True  # a special token's name in a text is ordinary text
        self.size = self.tokenizer.get_vocab_size()
        self.keep = keep
        self.words: dict[str, bytes] = {}
        self.starts = np.zeros(self.size, bool)  # ids of tokens that begin with a space or a line break
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.starts[i] = token[0] in "\u0120\u010a"

    def encode(self, texts: Iterable[str | None], batch_chars: int = 2_000_000) -> Iterator[np.ndarray]:
        """The ids of each text in turn; a null text has none."""
        waiting: list[str] = []
        held = 0
        for text in texts:
            waiting.append(text or "")
            held += len(waiting[-1])
            if held >= batch_chars:
                yield from self._encode(waiting)
                waiting, held = [], 0
        yield from self._encode(waiting)

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        get = self.words.get
        split = [None if any(map(t.__contains__, _UNEVEN)) else (" " + t if t[:1] not in (" ", "\n") else t).replace("\n", " \n").split(" ")[1:] for t in texts]
        found = [words and list(map(get, words)) for words in split]
        new = {w for words, ids in zip(split, found) if ids and None in ids for w, i in zip(words, ids) if i is None}
        fresh = self._encode_words(list(new))
        for text, words, ids in zip(texts, split, found):
            if not text:
                yield np.empty(0, "<u4")
            elif words is None:
                parts = (self.tokenizer.encode(part, add_special_tokens=False).ids for part in segments(text))
                yield np.concatenate([np.array(part, "<u4") for part in parts])
            else:
                if text[0] not in " \n":  # the first word has no space before it
                    head = self.tokenizer.encode(text[:len(words[0])], add_special_tokens=False).ids
                    ids[0] = np.array(head, "<u4").tobytes()
                yield np.frombuffer(b"".join([fresh[w] if i is None else i for w, i in zip(words, ids)] if None in ids else ids), "<u4")

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Encode new words as one running text and cut its ids where a token begins a word."""
        if not words:
            return {}
        text = "".join(w if w[:1] == "\n" else " " + w for w in words if w not in ("", "\n"))
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        packed, cuts = ids.tobytes(), (np.flatnonzero(self.starts[ids]) * 4).tolist() + [len(ids) * 4]
        fresh = dict(zip((w for w in words if w not in ("", "\n")), (packed[a:b] for a, b in zip(cuts, cuts[1:]))))
        for w in {"", "\n"}.intersection(words):  # a space or line break that ends its text
            fresh[w] = np.array(self.tokenizer.encode(w or " ", add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.words) < self.keep:
            self.words.update(fresh)
        return fresh


def word_encoder(spark: SparkSession, tokenizer_file: str) -> Callable[[], WordEncoder]:
    """A function for tasks that gives the worker's encoder; the file, about 1.5 MB, is broadcast."""
    definition = read_bytes(tokenizer_file)
    name, sent = ("words", zlib.crc32(definition), len(definition)), spark.sparkContext.broadcast(definition)
    return lambda: process_cache(name, lambda: WordEncoder(sent.value))
