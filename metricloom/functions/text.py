"""Text tokens shared by the keyword index, search and question grouping.

A token is a maximal run of Unicode letters and digits in the lower-cased
text; everything else separates tokens.  Letters are lower-cased one by one:
``İ`` gives ``i`` and ``Σ`` gives ``σ``, also at the end of a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters (\p{L}) and digits (\p{N}).
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text) -> Column:
    """Array of tokens of ``text`` in order, repeats kept; empty for NULL."""
    t = F.col(text) if isinstance(text, str) else text
    # translate() looks up every letter, so texts without these two skip it.
    plain = F.when(t.contains("İ") | t.contains("Σ"), F.translate(t, "İΣ", "iσ")).otherwise(t)
    return F.coalesce(
        F.regexp_extract_all(F.lower(plain), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def normalized_text(text) -> Column:
    """Tokens joined by single spaces; empty string when there is no token."""
    return F.array_join(tokens(text), " ")


def is_ascii(text) -> Column:
    """Whether ``text`` has ASCII characters only; false for NULL."""
    return F.coalesce(F.octet_length(text) == F.char_length(text), F.lit(False))


# For each byte its letter in lower case or its digit; 0 for what separates tokens.
_ASCII = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else 0 for b in range(256)], np.uint8)


def ascii_tokens(texts: pa.StringArray) -> pa.ListArray:
    """The same as :func:`tokens` for ASCII texts that end with a space, several times faster."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    letters = _ASCII[np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]]
    inside = letters != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))  # where a token starts, and where it ends
    starts = edges[::2]
    offsets = np.append(0, np.cumsum(edges[1::2] - starts)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters[inside]))
    return pa.ListArray.from_arrays(np.searchsorted(starts, ends - ends[0]).astype(np.int32), words)
