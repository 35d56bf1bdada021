"""Word shape features, used as fallback tokens for out-of-vocabulary words."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word's shape combines its first matching character class pattern, first matching ending pattern and length bucket.
_CHAR_CLASS_PATTERNS = (r"\pN", r"^\P{Ll}*\p{Lu}\P{Ll}*$", r"\p{Lu}", r"\pL")
_ENDING_PATTERNS = (r"[\pL\pN]$", r"[\pL\pN][,;:]$", r"[\pL\pN][.!?]$")
_LENGTH_BOUNDS = (3, 6, 10, 20)
NUM_SHAPES = (
    (len(_CHAR_CLASS_PATTERNS) + 1)
    * (len(_ENDING_PATTERNS) + 1)
    * (len(_LENGTH_BOUNDS) + 1)
)

_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_letters + string.digits).encode(), b"a" * 26 + b"A" * 26 + b"0" * 10
)


def compute_word_shapes(words: pa.Array) -> np.ndarray:
    """Return each word's shape id, in the range [0, `NUM_SHAPES`)."""
    encoded = _encode_char_classes(words)
    dictionary = encoded.dictionary
    shape_ids = np.searchsorted(_LENGTH_BOUNDS, pc.utf8_length(dictionary).to_numpy())
    for patterns in (_CHAR_CLASS_PATTERNS, _ENDING_PATTERNS):
        match_masks = [
            pc.match_substring_regex(dictionary, pattern).to_numpy(zero_copy_only=False)
            for pattern in patterns
        ]
        shape_ids = shape_ids * (len(patterns) + 1) + np.select(
            match_masks, range(len(patterns)), len(patterns)
        )
    return shape_ids.take(encoded.indices.to_numpy())


def _encode_char_classes(words: pa.Array) -> pa.DictionaryArray:
    """Map ASCII letters and digits to a, A or 0 and dictionary-encode. This preserves shapes and reduces cardinality."""
    validity, offsets, data = words.buffers()
    buffers = [
        validity,
        offsets,
        pa.py_buffer(bytes(data or b"").translate(_CHAR_CLASS_TABLE)),
    ]
    return pa.Array.from_buffers(
        words.type, len(words), buffers, offset=words.offset
    ).dictionary_encode()
