"""Token counts of whole texts from a finite-state transducer compiled from a BPE vocabulary.

A byte-pair encoding is the only split of a word into vocabulary tokens in which every two neighbours are stable: encoded
together they stay the same two tokens. So the last token of a longer prefix follows from the last tokens of a few
shorter ones, and what has to be remembered about a word read so far is finite: for each place where a token could still
be growing, the vocabulary node it has reached, the token before that place and how many tokens fewer there were then.
These are the transducer's states. Each transition carries the number of tokens it adds to (or, when letters merge, takes
from) the count. States and transitions are compiled when a text first needs them and shared by all later words.

White space returns the transducer to its start, so a chunk of text maps any state to a final one by a small summary: its
bytes before the first white space, the tokens of its whole words, and its bytes after the last. The summaries compose
associatively; a long text is summarised chunk by chunk and a prefix scan joins them.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import map_arrow, source, tokenizer_file

CHUNK_BYTES = 1 << 16
_WORDS_KEPT = 600_000
_EDGE = re.compile(rb"[ \t\n\r\x0b\x0c]")
Summary = tuple[bytes, int, bytes] | bytes  # (head, tokens of whole words, tail), or a chunk without white space


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class CountingTransducer:
    """Counts the tokens that the tokenizers library makes of a text, for a byte-level BPE file with word ends."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import regex
        from tokenizers import Tokenizer, models

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.end = spec["model"]["end_of_word_suffix"]
        self.library = Tokenizer.from_file(path)
        self.inner = models.BPE(vocab=spec["model"]["vocab"], merges=merges)
        self.final = models.BPE(vocab=spec["model"]["vocab"], merges=merges, end_of_word_suffix=self.end)
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.letters = _byte_letters()
        self.nodes: list[dict[str, int]] = [{}]
        self.inner_token: list[str | None] = [None]
        self.final_token: list[str | None] = [None]
        for token in spec["model"]["vocab"]:
            closes = token.endswith(self.end)
            node = 0
            for letter in token.removesuffix(self.end):
                if letter not in self.nodes[node]:
                    self.nodes[node][letter] = len(self.nodes)
                    self.nodes.append({})
                    self.inner_token.append(None)
                    self.final_token.append(None)
                node = self.nodes[node][letter]
            (self.final_token if closes else self.inner_token)[node] = token
        self.stable: dict[tuple[str | None, str, bool], bool] = {}
        self.words: dict[bytes, int] = {}
        self._reset()

    def _reset(self) -> None:
        start = ((0, None, 0),)
        self.states = [start]
        self.numbers = {(start, 0): 0}
        self.closing = [0]
        self.moves: dict[int, int] = {}

    def _stay(self, before: str | None, token: str, final: bool) -> bool:
        """Whether ``token`` after ``before`` is how the two are encoded together."""
        key = (before, token, final)
        if key not in self.stable:
            text = (before or "") + (token.removesuffix(self.end) if final else token)
            found = [t.value for t in (self.final if final else self.inner).tokenize(text)]
            self.stable[key] = found == ([before, token] if before else [token])
        return self.stable[key]

    def _compile(self, state: int, byte: int) -> int:
        """Add the transition for a byte; returns the next state and the tokens added (plus 128) in one number."""
        letter, grown, added, last, closing = self.letters[byte], [], None, None, None
        for node, before, fewer in self.states[state]:
            node = self.nodes[node].get(letter)
            if node is None:
                continue
            grown.append((node, before, fewer))
            token, end = self.inner_token[node], self.final_token[node]
            if added is None and token and self._stay(before, token, False):
                added, last = fewer + 1, token
            if closing is None and end and self._stay(before, end, True):
                closing = fewer + 1
        items = (*((n, b, f - added) for n, b, f in grown if self.nodes[n]), (0, last, 0))
        key = (items, closing - added)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(items)
            self.closing.append(closing - added)
        move = self.moves[state << 8 | byte] = self.numbers[key] << 8 | (added + 128)
        return move

    def _run(self, word: bytes) -> int:
        """Tokens of one word (a piece that the vocabulary never merges with its surroundings)."""
        state = count = 0
        moves = self.moves.get
        for byte in word:
            move = moves(state << 8 | byte)
            if move is None:
                move = self._compile(state, byte)
            state = move >> 8
            count += (move & 255) - 128
        return count + self.closing[state]

    def _word(self, word: bytes) -> int:
        """Tokens of the text between two white spaces."""
        text = word.decode("utf-8")
        if "<|" in text:  # may hold a special token
            return len(self.library.encode(text, add_special_tokens=False))
        text = unicodedata.normalize("NFC", text)
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        if len(self.states) > 400_000:
            self._reset()
        return sum(self._run(piece.encode("utf-8")) for piece in self.split(text))

    def _words(self, words: list[bytes]) -> int:
        counts = list(map(self.words.get, words, repeat(-1)))
        if -1 not in counts:
            return sum(counts)
        for k, n in enumerate(counts):
            if n < 0:
                counts[k] = n = self._word(words[k])
                if len(words[k]) <= 32 and len(self.words) < _WORDS_KEPT:
                    self.words[words[k]] = n
        return sum(counts)

    def summarise(self, chunk: bytes) -> Summary:
        first = _EDGE.search(chunk)
        if not first:
            return chunk
        words = chunk.split()
        head = words.pop(0) if first.start() else b""
        tail = words.pop() if not _EDGE.match(chunk[-1:]) else b""
        return head, self._words(words), tail

    def join(self, a: Summary, b: Summary) -> Summary:
        """The summary of two neighbouring chunks."""
        if isinstance(a, bytes):
            return a + b if isinstance(b, bytes) else (a + b[0], b[1], b[2])
        if isinstance(b, bytes):
            return a[0], a[1], a[2] + b
        return a[0], a[1] + self._words([w for w in (a[2] + b[0],) if w]) + b[1], b[2]

    def count(self, text: bytes | None) -> int:
        """Tokens of a text without added special tokens; none for no text."""
        if not text:
            return 0
        if len(text) <= CHUNK_BYTES:
            return self._words(text.lower().split() if b"<|" not in text else text.split())
        chunks = [self.summarise(text[k : k + CHUNK_BYTES]) for k in range(0, len(text), CHUNK_BYTES)]
        while len(chunks) > 1:  # up-sweep: neighbours join in pairs
            chunks = [self.join(*chunks[k : k + 2]) if k + 1 < len(chunks) else chunks[k] for k in range(0, len(chunks), 2)]
        whole = chunks[0]
        return self._word(whole) if isinstance(whole, bytes) else self._words([w for w in (whole[0], whole[2]) if w]) + whole[1]


_TRANSDUCERS: dict[str, CountingTransducer] = {}


def transducer(path: str) -> CountingTransducer:
    """The process's transducer for a tokenizer file, made on first use and kept by reused workers."""
    if path not in _TRANSDUCERS:
        _TRANSDUCERS[path] = CountingTransducer(path)
    return _TRANSDUCERS[path]


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) for each row of ``docs``.

    A NULL text counts as empty, with 0 bytes and tokens. Repeated rows each give a row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = transducer(tokenizer).count
        for batch in batches:
            texts = batch.column(1)
            sizes = pa.compute.fill_null(pa.compute.binary_length(texts), 0).cast(pa.int64())
            counts = [tokens(text.as_py()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(counts, pa.int64()), pa.array([n > limit for n in counts], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_arrow(slim, count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 2,048 tokens."""
    return token_counts(source(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
