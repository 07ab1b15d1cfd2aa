"""SentencePiece models run by the ``tokenizers`` library.

The model file is parsed, and its normaliser, space marker, merges or unigram
scores, and byte fallback are rebuilt as a ``Tokenizer``. Pieces never reach
across the start of a run of spaces, so a text is encoded as a sequence of
segments; each task encodes a distinct segment once, in multithreaded batches,
checks it against the ``sentencepiece`` library, and assembles texts from them.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from sentencepiece import sentencepiece_model_pb2 as protobuf
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from huddle.llm.texts import Interner, Lists, by_block

SPACE = "▁"
#: Model types and piece types of the file format.
UNIGRAM, BPE = 1, 2
NORMAL, USER_DEFINED = 1, 4
#: A task forgets its segments when it has seen this many, to bound its memory.
SEGMENTS_KEPT = 450_000
SEGMENT = re.compile(r" *[^ ]+(?: +\Z)?| +")
ENCODED = "struct<ids:array<int>,parity:boolean,restored:boolean>"


def _merges(pieces) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best score first."""
    usable = {p.piece: (-p.score, k) for k, p in enumerate(pieces) if p.type in (NORMAL, USER_DEFINED)}
    joined = [(rank, usable[left], usable[right], left, right)
              for piece, rank in usable.items() for cut in range(1, len(piece))
              if (left := piece[:cut]) in usable and (right := piece[cut:]) in usable]
    return [(left, right) for *_, left, right in sorted(joined)]


def build(model: bytes) -> Tokenizer:
    """A ``Tokenizer`` that encodes as the SentencePiece model does."""
    parsed = protobuf.ModelProto.FromString(model)
    spec, rules = parsed.trainer_spec, parsed.normalizer_spec
    if spec.model_type == UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in parsed.pieces], spec.unk_id, spec.byte_fallback)
    elif spec.model_type == BPE:
        vocabulary = {p.piece: k for k, p in enumerate(parsed.pieces)}
        core = models.BPE(vocabulary, _merges(parsed.pieces), unk_token=parsed.pieces[spec.unk_id].piece,
                          fuse_unk=True, byte_fallback=spec.byte_fallback)
    else:
        raise ValueError(f"model type {spec.model_type} is neither unigram nor BPE")
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    out = Tokenizer(core)
    out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    back = [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
    out.decoder = decoders.Sequence(back + [decoders.Strip(" ", 1, 0)] * rules.add_dummy_prefix)
    return out


class Encoder:
    """Encodes texts by their segments.

    ``exact`` tells whether the model leaves text as it is, so that decoding
    must give it back.
    """

    def __init__(self, model: bytes, threads: int):
        # Read by the library when it starts its threads.
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        parsed = protobuf.ModelProto.FromString(model)
        rules = parsed.normalizer_spec
        self.tokenizer = build(model)
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.lead = " " if rules.add_dummy_prefix else ""
        self.exact = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces
        # Other models may join across spaces or change them: there a text is one segment.
        self.cut = self.exact and not any(SPACE in p.piece.lstrip(SPACE) for p in parsed.pieces)
        self._forget()

    def _forget(self) -> None:
        self.seen, self.ids = Interner(), Lists()
        self.parity = self.restored = np.zeros(0, bool)

    def _learn(self, fresh: list[str]) -> None:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)]
        back = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ids.add(np.fromiter(chain.from_iterable(ids), np.int64, lengths.sum()), lengths)
        self.parity = np.append(self.parity, [a == b for a, b in zip(ids, self.reference.encode(fresh, num_threads=1))])
        self.restored = np.append(self.restored, [a == b for a, b in zip(back, fresh)])

    def segments(self, text: str) -> list[str]:
        if not text or not self.cut:
            return [text] if text else []
        if self.lead and "  " not in text and text[0] != " " != text[-1]:
            return text.split(" ")
        return [s[len(self.lead):] for s in SEGMENT.findall(self.lead + text)]

    def __call__(self, column: pa.Array) -> pa.Array:
        if len(self.seen) > SEGMENTS_KEPT:
            self._forget()
        segments = [self.segments(t or "") for t in column.to_pylist()]
        counts = np.append(0, np.cumsum([len(s) for s in segments]))
        numbers = self.seen.numbers(list(chain.from_iterable(segments)))
        if self.seen.fresh:
            self._learn(self.seen.fresh)
            self.seen.fresh = []
        ids, ends = self.ids.joined(numbers)

        def all_of(flags: np.ndarray) -> pa.Array:
            wrong = np.append(0, np.cumsum(~flags[numbers]))[counts]
            return pa.array(np.diff(wrong) == 0)

        offsets = np.append(0, ends)[counts]
        return pa.StructArray.from_arrays([
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())),
            all_of(self.parity), all_of(self.restored)], ["ids", "parity", "restored"])


def encode(text: Column, model: bytes, threads: int = 2) -> Column:
    """(ids, parity, restored) of a text under a SentencePiece model.

    ``parity`` tells whether the ``sentencepiece`` library gives the same ids,
    ``restored`` whether decoding them gives the text back. A null or empty
    text has no ids, and both hold. Each task encodes with ``threads`` threads.
    """
    return by_block(lambda: Encoder(model, threads), ENCODED)(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of an array of piece ids; null counts as no ids."""
    def make():
        tokenizer = build(model)
        return lambda column: pa.array(
            tokenizer.decode_batch([i or [] for i in column.to_pylist()], skip_special_tokens=False), pa.string())

    return by_block(make, "string")(ids)
