import numpy as np
import pyarrow as pa
import xxhash

from tillstream.llm.texts import word_hashes, word_keys


def test_distinct_words_get_distinct_keys_and_hashes():
    variants = [
        f"{'a' * prefix_length}{char}{'a' * suffix_length}"
        for prefix_length in range(40)
        for suffix_length in range(40)
        for char in "Ab\0é"
    ]
    texts = ["", " \t\r\n\x0b\x0c".join(variants), "ab", "", "ab\xa0c ", " "]
    words_per_text = [text.encode().lower().split() for text in texts]
    expected = [
        xxhash.xxh3_64_intdigest(word) for words in words_per_text for word in words
    ]
    (hashes, bounds), (keys, _) = word_hashes(pa.array(texts)), word_keys(
        pa.array(texts)
    )
    assert hashes.tolist() == expected
    assert np.diff(bounds).tolist() == list(map(len, words_per_text))
    assert (
        len(set(zip(keys.tolist(), expected, strict=True)))
        == len(set(keys.tolist()))
        == len(set(expected))
    )
