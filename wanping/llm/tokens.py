"""Exact SentencePiece BPE encoding by last-token tables, and decoding.

Every prefix of a BPE-encoded word has one encoding of its own, so storing the
last token of each prefix is enough to recover them all. An automaton over the
vocabulary finds the pieces that end at each character; the one that may follow
the last token of the prefix before it is that prefix's last token. The ids are
then read backwards from the end of the word. This takes one pass over a word,
where merging pairs takes one step for each merge.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain
from math import inf

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from wanping.catalog import table_path
from wanping.session import ship_package

TOGETHER = 500  # texts whose ids a task holds at once
MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_OTHER = -1  # a character that is no piece, written as its bytes
_NONE = -2  # no token ends here, or no token comes before


class PieceEncoder:
    """Encodes texts as the model's own library does, without sampling.

    `cached_words` bounds the memory for words seen before, not the words.
    """

    def __init__(self, model: bytes, cached_words: int = 1_000_000):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.get_piece_size()
        self.end_id = lib.eos_id()
        self.pieces = [lib.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: lib.get_score(i) for i in plain}
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(size) if lib.is_byte(i)}
        if any(SPACE in p.lstrip(SPACE) or (p[:2] == SPACE * 2 and p.strip(SPACE)) for p in self.ids):
            raise ValueError("the vocabulary joins words, so words can't be encoded one by one")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        # Words are cut from what follows where no piece has such a pair of characters, so nothing could merge there.
        inner = {(x, y) for p in self.ids for x, y in zip(p, p[1:]) if x != SPACE}
        odd = re.escape("".join({x for x, y in inner if x.isalnum() and not y.isalnum()}))
        stop = "" if "\n" in "".join(self.ids) else "\n"
        self.chunk = re.compile(rf" *[^\W_{odd}]+(?![^\W_])| *[^ {stop}]+| +" + f"|{stop}" * bool(stop))
        self.written = [str(i) for i in range(size)]
        self.steps: dict[int, list[tuple[float, str, str]] | None] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.runs: dict[int, list[int]] = {}
        self.words: dict[str, list[int]] = {}
        self.cached_words = cached_words

    def merge(self, text: str) -> tuple[list[str], list[tuple[float, str, str]]]:
        """BPE by its definition: join the best-scored neighbours, leftmost first, until none are left.

        Also returns each step's score with the first and the last part after it.
        """
        parts: list[str] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, int, str]] = []
        steps, tail = [], len(parts) - 1

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(parts) and (score := self.scores.get(joined := parts[i] + parts[j])) is not None:
                heapq.heappush(heap, (-score, i, j, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            score, i, j, joined = heapq.heappop(heap)
            if not parts[i] or not parts[j] or after[i] != j or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j], after[i] = joined, "", after[j]
            if j == tail:
                tail = i
            else:
                before[after[i]] = i
            steps.append((-score, parts[0], parts[tail]))
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in parts if p], steps

    def growth(self, token: int) -> list[tuple[float, str, str]] | None:
        """The steps that make a piece of its characters, with a last one that never comes; None if they don't make it."""
        if token not in self.steps:
            piece = self.pieces[token]
            parts, steps = self.merge(piece)
            self.steps[token] = [(inf, piece[0], piece[-1]), *steps, (-inf, piece, piece)] if parts == [piece] else None
        return self.steps[token]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the two tokens can stand side by side.

        Each grows from its characters as it would alone, the better score
        first, unless the parts at the border join before they have grown on.
        """
        b = self.growth(right)
        if b is None or left in (_NONE, _OTHER):
            return b is not None
        a = self.growth(left)
        i = j = 0
        while True:
            across = self.scores.get(a[i][2] + b[j][1], -inf)
            own, other = a[i + 1][0], b[j + 1][0]
            if across > own and across >= other:
                return False
            if own == other == -inf:
                return True
            if own >= other:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> list[int]:
        """Ids of a text without runs of spaces, by its table of last tokens."""
        last, length = [_NONE] + [_OTHER] * len(word), [0] + [1] * len(word)
        pairs = self.pairs
        for end, (token, size) in self.automaton.iter(word):
            pair = last[end + 1 - size], token
            fits = pairs.get(pair)
            if fits is None:
                fits = pairs[pair] = self.may_follow(*pair)
            if fits:
                last[end + 1], length[end + 1] = token, size
        ids: list[int] = []
        at = len(word)
        while at:
            if last[at] == _OTHER:
                ids.extend(self.byte_ids[b] for b in reversed(word[at - 1].encode()))
            else:
                ids.append(last[at])
            at -= length[at]
        return ids[::-1]

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of some spaces and the word after them.

        Pieces of spaces alone score below all others and alike, so they join
        last: a run is merged by itself, without the space that the word took.
        """
        word = chunk.lstrip(" ")
        spaces = len(chunk) - len(word)
        if not spaces:
            return self.encode_word(word)
        ids = self.encode_word(SPACE + word) if word else []
        if spaces == 1 and word:
            return ids
        if word and ids[0] != self.ids[SPACE]:
            spaces -= 1
        elif word:
            ids = ids[1:]
        if spaces not in self.runs:
            self.runs[spaces] = [self.ids[p] for p in self.merge(SPACE * spaces)[0]]
        return self.runs[spaces] + ids

    def encode(self, text: str) -> list[int]:
        """All ids of a text, the end id last."""
        if not text:
            return [self.end_id]
        chunks = self.chunk.findall(" " + text.replace(SPACE, " "))
        if len(self.words) > self.cached_words:
            self.words.clear()
        words = self.words
        try:
            ids = list(chain.from_iterable(map(words.__getitem__, chunks)))
        except KeyError:
            long = {}  # very long chunks are not kept
            for chunk in chunks:
                if chunk not in words and chunk not in long:
                    (words if len(chunk) <= 64 else long)[chunk] = self.encode_chunk(chunk)
            ids = [i for chunk in chunks for i in (words[chunk] if chunk in words else long[chunk])]
        ids.append(self.end_id)
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


_ENCODERS: dict[bytes, PieceEncoder] = {}


def encoder(model: bytes) -> PieceEncoder:
    """This process's encoder for the model, with the words it has seen."""
    key = hashlib.sha256(model).digest()
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(model)
    return _ENCODERS[key]


def encode_documents(docs: DataFrame, model: bytes, with_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again, one row for each row of `docs`.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256 (of the ids joined by
    spaces, and of the decoded text), with_ids: also token_ids. A null text
    counts as an empty one, which is the end id alone. Other columns are left out.
    """
    ship_package(docs.sparkSession)
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["token_ids"] * with_ids
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        for batch in (whole.slice(at, TOGETHER) for whole in batches for at in range(0, len(whole), TOGETHER)):
            rows: list[list] = [[], [], []]
            tokens: list[list[int]] = []
            for text in batch.column(1):
                ids = pieces.encode(text.as_py() or "")
                rows[0].append(len(ids))
                rows[1].append(hashlib.sha256(" ".join([pieces.written[i] for i in ids]).encode()).hexdigest())
                rows[2].append(hashlib.sha256(pieces.decode(ids).encode()).hexdigest())
                if with_ids:
                    tokens.append(ids)
            columns = [batch.column(0), pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.string()), pa.array(rows[2], pa.string())]
            if with_ids:
                columns.append(pa.array(tokens, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(run, schema)


def read_model(folder: str | None = None) -> bytes:
    """The tokenizer model, about half a MB, from `folder` or TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return encode_documents(spark.read.parquet(table_path(root, "documents")), read_model(), with_ids=False)
