"""The regex tokenizer against a direct left-to-right scan of the tokenizing rule."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from marketpulse.functions import text as X
from marketpulse.operators.tokens import with_tokens
from marketpulse.sources.tables import custom_words

ALPHABET = list("abcXYZ019") + list("手机表平板耳") + list(" +-_/.!") + ["é", "Ω", "ß"]


def _is_han(ch):
    return "CJK UNIFIED IDEOGRAPH" in unicodedata.name(ch, "")


def _is_word_char(ch):
    return (ch.isalpha() or unicodedata.category(ch).startswith("N")) and not _is_han(ch)


def scan(text, words):
    """At each position: the longest custom word starting there, else one Han
    character, else a maximal run of other letters and digits; anything else separates."""
    text = text.lower()
    words = sorted({w.strip().lower() for w in words if w.strip()}, key=len, reverse=True)
    out, i = [], 0
    while i < len(text):
        match = next((w for w in words if text.startswith(w, i)), None)
        if match:
            out.append(match)
            i += len(match)
        elif _is_han(text[i]):
            out.append(text[i])
            i += 1
        elif _is_word_char(text[i]):
            j = i
            while j < len(text) and _is_word_char(text[j]):
                j += 1
            out.append(text[i:j])
            i = j
        else:
            i += 1
    return out


texts = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=25)
dictionaries = st.lists(st.text(alphabet=ALPHABET, min_size=1, max_size=4), max_size=5)


@settings(max_examples=25, deadline=None)
@given(texts, dictionaries)
def test_tokenizer_matches_scan(spark, rows, words):
    df = spark.createDataFrame([(t,) for t in rows], "s string")
    got = [r.t for r in df.select(X.tokenize("s", words).alias("t")).collect()]
    assert got == [scan(t, words) for t in rows]


def test_dictionary_of_any_size(spark):
    """A dictionary far beyond what one pattern could hold, with words of one to many characters."""
    words = [f"{first}{i}{last}" for i in range(15_000) for first, last in (("", " x"), ("手机", ""), ("ab-", ".c"), ("Z", "板"))]
    words += ["手", "b", " Play ", "play", "a\\Eb", None, " "]
    texts = ["手机77 12 x手机 ab-14999.cd z3板Z3 板", "PLAY b手表 a\\eb", "", "  ", None, "手机77 12 x手机 ab-14999.cd z3板Z3 板"]
    known = custom_words(spark.createDataFrame([(word,) for word in words], "word string"))
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, name string")
    got = {row.n: row.tokens for row in with_tokens(rows, known, "name").collect()}
    assert got == {n: scan(text or "", [word for word in words if word]) for n, text in enumerate(texts)}
