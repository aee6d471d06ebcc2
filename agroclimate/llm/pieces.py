"""SentencePiece encoding and decoding on the ``tokenizers`` library.

The model file is parsed and its normaliser, white space marker, scores and byte fallback are
rebuilt. Pieces never reach across the start of a word, so each distinct word is encoded once per
task, in multithreaded batches, and checked against SentencePiece itself at that moment.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2 as protobuf
from tokenizers import Tokenizer, decoders, models, normalizers

from agroclimate.llm.common import WordCodes, kept_between_tasks, map_texts

MARKER = "▁"
NORMAL, USER_DEFINED = 1, 4
UNIGRAM, BPE = 1, 2


def parse_model(data: bytes) -> protobuf.ModelProto:
    """The parsed model; refuses settings that this backend does not rebuild."""
    model = protobuf.ModelProto()
    model.ParseFromString(data)
    normalizer, trainer = model.normalizer_spec, model.trainer_spec
    unsupported = {
        "model type": trainer.model_type not in (UNIGRAM, BPE),
        "extra white space removal": normalizer.remove_extra_whitespaces,
        "marker at word ends": trainer.treat_whitespace_as_suffix,
        "unescaped white space": not normalizer.escape_whitespaces,
        "no dummy prefix": not normalizer.add_dummy_prefix,
        "pieces across words": any(re.search(f"[^{MARKER}]{MARKER}", piece.piece) for piece in model.pieces),
    }
    if found := [name for name, is_so in unsupported.items() if is_so]:
        raise ValueError(f"unsupported SentencePiece model: {', '.join(found)}")
    return model


def merge_order(model: protobuf.ModelProto) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best score first."""
    rank = {p.piece: k for k, p in enumerate(model.pieces) if p.type in (NORMAL, USER_DEFINED)}
    merges = []
    for piece, k in rank.items():
        halves = ((piece[:at], piece[at:]) for at in range(1, len(piece)))
        ways = [(rank[a], rank[b], a, b) for a, b in halves if a in rank and b in rank]
        merges += [(-model.pieces[k].score, k, *way) for way in ways]
    return [(a, b) for *_, a, b in sorted(merges)]


def build_tokenizer(model: protobuf.ModelProto) -> Tokenizer:
    """An equal tokenizer of the ``tokenizers`` library; the dummy prefix is left to the caller."""
    trainer = model.trainer_spec
    if trainer.model_type == UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in model.pieces], trainer.unk_id, trainer.byte_fallback)
    else:
        core = models.BPE(
            {p.piece: k for k, p in enumerate(model.pieces)},
            merge_order(model),
            unk_token=model.pieces[trainer.unk_id].piece,
            fuse_unk=True,
            byte_fallback=trainer.byte_fallback,
        )
    tokenizer = Tokenizer(core)
    steps = [normalizers.Replace(" ", MARKER)]
    if model.normalizer_spec.precompiled_charsmap:
        steps.insert(0, normalizers.Precompiled(model.normalizer_spec.precompiled_charsmap))
    tokenizer.normalizer = normalizers.Sequence(steps)
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), decoders.Strip(" ", 1, 0)]
    )
    return tokenizer


class Codec:
    """Encodes and decodes whole texts.

    ``differing`` holds the words on which the libraries disagree, ``lossy`` those that do not decode to themselves.
    """

    def __init__(self, data: bytes):
        model = parse_model(data)
        self.tokenizer = build_tokenizer(model)
        self.original = SentencePieceProcessor(model_proto=data)
        # a space at the end of a text is a word of its own, which SentencePiece only gives after another one
        self.last_space = self.original.encode("a ")[len(self.original.encode("a")) :]
        self.joins = model.trainer_spec.model_type == BPE
        self.starts_word = np.array([piece.piece.startswith(MARKER) for piece in model.pieces])
        self.differing: set[str] = set()
        self.lossy: set[str] = set()
        self.codes = WordCodes(self._encode_words)

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), 1000):
            some = words[at : at + 1000]
            yield from self._encode_joined(some) or self._encode_singly(some)

    def _encode_joined(self, words: list[str]) -> list[bytes] | None:
        """The ids of every word from one text of them all; ``None`` where the libraries or the words call for a closer look."""
        text = "".join(words)
        if not self.joins or text.count(" ") != len(words) or MARKER in text:
            return None
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        found = np.array(ids, "<i4")
        starts = np.flatnonzero(self.starts_word[found])
        if len(starts) != len(words) or ids != self.original.encode(text[1:]) or self.decode(found) != text[1:]:
            return None
        data, ends = found.tobytes(), [*(4 * starts[1:]).tolist(), 4 * len(found)]
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def _encode_singly(self, words: list[str]) -> Iterator[bytes]:
        found = self.tokenizer.encode_batch(words, add_special_tokens=False)
        expected = self.original.encode([word[1:] for word in words], num_threads=1)
        decoded = self.tokenizer.decode_batch([word.ids for word in found], skip_special_tokens=False)
        self.lossy.update(word for word, back in zip(words, decoded) if back != word[1:])
        for word, ours, theirs in zip(words, found, expected):
            if ours.ids != (self.last_space if word == " " else theirs):
                self.differing.add(word)
            yield np.array(ours.ids, "<i4").tobytes()

    def encode(self, text: str) -> tuple[np.ndarray, bool, bool]:
        """The ids of ``text``, whether both libraries give them, and whether they decode to the text.

        No piece and no character reaches across the start of a word, so a text decodes as its words do.
        """
        if not text:
            words = []
        elif "  " in f" {text}":
            words = re.findall(" +[^ ]*", f" {text}")
        else:
            words = [f" {word}" for word in text.split(" ")]
        ids = np.frombuffer(b"".join(self.codes(words)), "<i4")
        return ids, *(not odd or odd.isdisjoint(words) for odd in (self.differing, self.lossy))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; the marker character itself comes back as a space."""
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def codec(model: bytes) -> Codec:
    """The codec of a model, kept with the words it knows for the next tasks of a process."""
    return kept_between_tasks(Codec, model)


def encode_documents(docs: DataFrame, model: bytes, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_tokens``, ``ids_crc32``, ``parity``, ``round_trip`` and ``token_ids``.

    The ids are those of the ``tokenizers`` library; ``parity`` says that SentencePiece encodes every
    word alike. ``round_trip`` says that decoding gives the text back. Null and empty texts
    have no tokens; repeated rows are encoded one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[str], list[tuple]]:
        encode = codec(shared.value).encode

        def row(text: str) -> list[tuple]:
            ids, parity, round_trip = encode(text)
            return [(len(ids), zlib.crc32(ids.tobytes()), parity, round_trip, ids)]

        return row

    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    added = "n_tokens long, ids_crc32 long, parity boolean, round_trip boolean, token_ids array<int>"
    return map_texts(source, added, start).withColumnRenamed("doc", id_col)
