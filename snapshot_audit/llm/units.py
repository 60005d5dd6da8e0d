"""Short runs of text that tokenizers encode alone just as within the whole text.

A run begins at white space that follows a visible character. Byte-level and
word tokenizers start a token there, and sentence-piece models keep no piece
that goes on over a space, so a text's tokens are those of its runs in order.
Each different run of a batch needs encoding only once.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from snapshot_audit.llm.words import flat

_BYTES = np.arange(256)
ANY_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
ONLY_SPACE = _BYTES == 32


def cut_runs(texts: pa.Array, breaks: np.ndarray = ONLY_SPACE) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The runs of all texts in order, and the index of each text's first run (and the end).

    ``breaks`` marks the bytes that may begin a run. White space at the end of a
    text stays with its last run, and so does a break after white space outside
    ASCII or after the mark that piece models write for a space. An empty text
    has no runs.
    """
    data, offsets = flat(texts)
    at = np.flatnonzero(breaks[data])
    last, second, third = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    wide = ((second == 0xC2) & ((last == 0x85) | (last == 0xA0))) | ((third >= 0xE1) & (third <= 0xE3) & np.isin(second, (0x80, 0x81, 0x96, 0x9A)))
    ends = np.zeros(len(data) + 2, bool)
    ends[offsets] = True
    at = at[(last > 32) & ~wide & ~ends[at + 1]]
    first = np.zeros(len(data) + 1, bool)
    first[at] = first[offsets] = True
    begins = np.flatnonzero(first[:-1])
    bounds = np.append(begins, len(data)).astype(np.int64)
    runs = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
    return runs.dictionary_encode(), np.searchsorted(begins, offsets)


def batch_encoder(tokenizer_file: str, specials: bool = True):
    """A function from a list of texts to the tokens of each, without added ones.

    A ``.json`` file is read by tokenizers and gives encodings, a ``.model`` file
    by sentencepiece and gives lists of ids. Without ``specials``, their strings
    are plain text. The file is a path or a name in the folder TOKENIZER_DIR.
    """
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return lambda texts: model.encode(texts, num_threads=1)
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not specials
    return lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)
