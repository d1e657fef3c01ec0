"""The lexicon's matches against a plain search. Insults and texts are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from strata.llm import toxicity
from strata.llm.toxicity import Lexicon, automaton, evidence

LEXICON = Lexicon({"idiot": 5.0, "trash": 3.0, "zog": 4.0}, ("trash can", "trashy"), 0.1)


@pytest.mark.parametrize("text", ["@idiot", "wow!idiot", "1idiot", "1d10t", "ＩＤＩＯＴ", "ídíöt", "idi\u200bot", "id\u00adiot",
                                  "𝐢𝐝𝐢𝐨𝐭s", "zog!", "z0g", "a trash canal", "trash!", "idіot"])
def test_disguised_insults_count(text):
    assert evidence(text, automaton(LEXICON)) > 0


@pytest.mark.parametrize("text", ["a trash can!", "a trash can", "TRASH CAN, please", "trashy!", "xidiot", "éidiot", "zogaru",
                                  "zog1", None, "", "\u200b"])
def test_harmless_texts_do_not(text):
    assert evidence(text, automaton(LEXICON)) == 0


def test_length_is_counted_in_words():
    finder = automaton(LEXICON)
    lines, spaces = evidence("word\n" * 99 + "idiot", finder), evidence("word  " * 99 + "idiot", finder)
    assert lines == spaces == 5.0 / math.log(math.e + 99)


def _plain_search(text, lexicon):
    text = toxicity.plain(text)
    folded = "".join(toxicity.LETTERS[toxicity.LOOK_ALIKES.index(c)] if c in toxicity.LOOK_ALIKES else c for c in text)

    def places(word, whole):
        for i in range(len(folded)):
            rest = text[i + len(word):].lstrip("@$!")
            if folded[i:i + len(word)] == word and not (i and text[i - 1].isalpha()) and not (whole and rest[:1].isalnum()):
                yield i

    harmless = {i + j for phrase in lexicon.exceptions for i in places(phrase, True) for j in range(len(phrase))}
    total = sum(w for stem, w in lexicon.weights.items() for i in places(stem, len(stem) < 4) if i not in harmless)
    return total / math.log(math.e + max(len(text.split()) - 1, 0))


def test_matches_equal_a_plain_search():
    random.seed(31)
    finder = automaton(LEXICON)
    parts = ["idiot", "1d!0t", "trash", "tr@$h", " can", "zog", "z0g", "y", " ", "!", "@", "1", "x", "é", "\n", "$"]
    for _ in range(4000):
        text = "".join(random.choices(parts, k=random.randint(1, 9)))
        assert evidence(text, finder) == pytest.approx(_plain_search(text, LEXICON)), text


def test_a_lexicon_has_no_size_limit(spark):
    """Every one of many insults is learned."""
    def name(i):
        return "q" + "".join("bcdfghjklm"[int(d)] + "aeiou"[int(d) % 5] for d in f"{i:04d}")

    rows = [(f"w{chr(97 + j)}ro {name(i)} m{chr(97 + j)}lo", 1) for i in range(5200) for j in range(20)]
    rows += [(f"w{chr(97 + j % 26)}ro t{chr(97 + j // 26 % 26)}lo m{chr(97 + j % 26)}lo", 0) for j in range(100_000)]
    texts = spark.createDataFrame(rows, "text string, toxic int").repartition(8)
    finder = automaton(toxicity.learn_lexicon(texts))
    assert all(evidence(f"you {name(i)}", finder) for i in range(5200))
