"""Words of texts as arrays of numbers, with bounded memory for very long texts."""

from __future__ import annotations

import numpy as np

#: Bytes of text split at once.
PIECE = 1 << 20


def word_numbers(text: bytes, table: bytes, numbers: dict[bytes, int], kind: type = np.int64) -> np.ndarray:
    """The number of each word of a UTF-8 text, in order.

    ``table`` translates the text's bytes and turns those between words into blanks; ``numbers`` gives a word's number.
    """
    text, start, found = text.translate(table), 0, [np.zeros(0, kind)]
    while start < len(text):
        end = text.find(b" ", start + PIECE) % (len(text) + 1)  # the end of the text where no blank follows
        words = text[start:end].split()
        found.append(np.fromiter(map(numbers.__getitem__, words), kind, len(words)))
        start = end
    return np.concatenate(found)
