"""Public tokenizer files behind one interface that encodes each distinct word once per worker.

A text is cut where the tokenizer can never join two tokens, so the token
sequence of the text is that of its parts in a row.  An encoder remembers the
parts it has met; when its table is full it starts again, which costs time but
never changes a result.  Files that could join tokens over a blank are found
when they are loaded; their texts are encoded whole.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable

import numpy as np
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

REMEMBERED = 600_000
LONGEST_PART = 64


class _JsonFile:
    """A ``tokenizers`` file, encoded without added special tokens, truncation or padding."""

    _probe = "ab cd. 12, ,. ab"
    _stop = re.compile(rb"(?<=[a-z0-9])([.,])(?=\s|$)")

    def __init__(self, content: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = tokenizers.Tokenizer.from_str(content.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        splitter, lower = self.tokenizer.pre_tokenizer, self.tokenizer.normalizer
        pieces = [p for p, _ in splitter.pre_tokenize_str(self._probe)] if splitter else [self._probe]
        self.separable = pieces == ["ab", "cd", ".", "1", "2", ",", ",.", "ab"] or pieces == [
            "ab", "cd", ".", "12", ",", ",.", "ab"]
        self.folds = lower is not None and lower.normalize_str("A b") == "a b"

    def parts(self, text: str) -> list:
        """Words; where letter case cannot matter, in lower case and without a closing stop or comma."""
        if self.folds and "<" not in text:
            try:  # single-byte characters only: none can combine with the letter before it
                return self._stop.sub(rb" \1", text.encode("latin-1").lower()).split()
            except UnicodeEncodeError:
                pass
        return text.split(" ")

    def encode(self, texts: list) -> list[list[int]]:
        words = [t.decode("latin-1") if isinstance(t, bytes) else t for t in texts]
        plain = [self.folds and w.isascii() and w.isalpha() and w.islower() for w in words]
        rest = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p],
                                                     add_special_tokens=False))
        model = self.tokenizer.model
        return [[t.id for t in model.tokenize(w)] if p else next(rest).ids for w, p in zip(words, plain)]


class _ModelFile:
    """A ``sentencepiece`` file, encoded without begin or end tokens."""

    _probe = " a  b ﬁé \t"
    _pieces = re.compile(" *[^ ]+| +")

    def __init__(self, content: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        names = (self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size()))
        self.separable = (self.processor.normalize(self._probe) == "▁" + self._probe.replace(" ", "▁")
                          and not any("▁" in name.lstrip("▁") for name in names))

    def parts(self, text: str) -> list:
        """Words with the blanks before them; the library puts one blank before every text."""
        return self._pieces.findall(" " + text.replace("▁", " ")) if text else []

    def encode(self, texts: list) -> list[list[int]]:
        if not self.separable:
            return self.processor.encode(texts, num_threads=1)
        # The library adds the first blank again; blanks alone need a letter before them to count in full.
        blank = len(self.processor.encode("a"))
        return [ids[blank:] if not part.strip(" ") else ids for part, ids in zip(texts, self.processor.encode(
            [part[1:] if part.strip(" ") else "a" + part for part in texts], num_threads=1))]


class WordEncoder:
    """Token ids of whole texts, as little-endian 32-bit integers."""

    def __init__(self, content: bytes, suffix: str) -> None:
        kinds = {".json": _JsonFile, ".model": _ModelFile}
        if suffix not in kinds:
            raise ValueError(f"unknown tokenizer file type {suffix!r}; expected .json or .model")
        self.file, self.known = kinds[suffix](content), {}

    def __call__(self, texts: Iterable[str]) -> list[bytes]:
        if not self.file.separable:
            return [np.array(ids, "<u4").tobytes() for ids in self.file.encode(list(texts))]
        parts = [self.file.parts(text) for text in texts]
        found = [list(map(self.known.get, words)) for words in parts]
        fresh = list({word for words, ids in zip(parts, found) if None in ids
                      for word, known in zip(words, ids) if known is None})
        new = {part: np.array(ids, "<u4").tobytes() for part, ids in zip(fresh, self.file.encode(fresh))}
        out = [b"".join(ids) if None not in ids else
               b"".join([new[word] if known is None else known for word, known in zip(words, ids)])
               for words, ids in zip(parts, found)]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
        self.known.update((part, ids) for part, ids in new.items() if len(part) <= LONGEST_PART)
        return out


_loaded: dict[str, WordEncoder] = {}


class TokenizerFile:
    """A tokenizer file, read where the job is planned and sent to the workers as bytes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, "rb") as file:
            content = file.read()
        self.suffix, self.version = os.path.splitext(path)[1], hashlib.sha256(content).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def encoder(self) -> WordEncoder:
        """The worker's encoder for this file; it outlives a task, with the words it has met."""
        if self.version not in _loaded:
            _loaded.clear()
            _loaded[self.version] = WordEncoder(self._content.value, self.suffix)
        return _loaded[self.version]
