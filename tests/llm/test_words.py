import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from orderlens.llm.words import HashIndex, Words, hash_words

TEXT_FRAGMENTS = ["a", "B", "é", " ", "_", "7", "\n", "x" * 8, "y" * 33]
TEXTS = st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1)


@given(TEXTS)
def test_word_splitting_matches_regex_and_hashes_do_not_collide(texts):
    words = Words.by_ascii_rules(pa.array(["skipped", *texts])[1:])
    words_by_text = [
        [words.spelling(i) for i in range(start, end)] for start, end in words.ranges()
    ]
    assert words_by_text == [re.findall(r"[a-z0-9é]+", text.lower()) for text in texts]
    all_words = [word for text_words in words_by_text for word in text_words]
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


def test_unicode_words_are_lowercased_and_split_on_punctuation():
    words = Words.of(pa.array(["ÉCOLE—Москва’s x"]))
    assert words.hashes().tolist() == hash_words(["école", "москва", "s", "x"]).tolist()


def test_hash_index_finds_only_indexed_hashes():
    assert HashIndex(hash_words(["b", "a"])).find(
        hash_words(["a", "c", "b"])
    ).tolist() == [1, -1, 0]
