"""Scoring takes time in proportion to a text's length, also without any word break."""

import time

from veilwork.llm import toxicity


def test_very_long_words_are_read_in_seconds():
    plain = "abcdefghijklm" * 80_000  # over a million letters without a break
    start = time.monotonic()
    found = toxicity.features(plain, restore=lambda word: word)
    assert time.monotonic() - start < 10 and found


def test_disguised_words_are_found_whole():
    words = [m.group() for m in toxicity.DISGUISED.finditer("plain b@d worrrrd, s.p.e.l.l and w0rse")]
    assert words == ["b@d", "worrrrd", "s.p.e.l.l", "w0rse"]
