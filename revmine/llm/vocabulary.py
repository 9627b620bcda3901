"""Word codecs over tokenizer files, one for each Python worker and vocabulary.

Paths default to the folder that the environment variable ``TOKENIZER_DIR``
names. A file is read once, on the driver; its text (a vocabulary of fixed
size, about 2 MB) travels with the tasks.
"""

from __future__ import annotations

import json
import os
import re

from revmine.llm.wordcodec import WordCodec

#: Words of Latin letters alone, which no split pattern cuts. Lower case: as a tokenizer that ignores case sees them.
PLAIN = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
PLAIN_LOWER = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
_CODECS: dict[str, WordCodec] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in printable]
    return {x: chr(x) for x in printable} | {x: chr(256 + i) for i, x in enumerate(others)}


def library_codec(config: str) -> WordCodec:
    """The codec for a byte-level BPE file of the tokenizers library, given as its text.

    Special tokens' strings in a text are ordinary text, and none are added.
    """
    if config not in _CODECS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one thread for each task
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(config)
        tokenizer.encode_special_tokens = True
        bare = json.loads(config)["normalizer"] is not None
        plain, letters, model = PLAIN_LOWER if bare else PLAIN, byte_letters(), tokenizer.model

        def encode(words: list[bytes]) -> list[list[int]]:
            out = [[x.id for x in model.tokenize(w.decode("latin-1").translate(letters))] if plain.fullmatch(w) else None for w in words]
            rest = [i for i, ids in enumerate(out) if ids is None]
            for i, x in zip(rest, tokenizer.encode_batch([words[i].decode() for i in rest], add_special_tokens=False), strict=True):
                out[i] = x.ids
            return out

        _CODECS[config] = WordCodec(encode, bare)
    return _CODECS[config]
