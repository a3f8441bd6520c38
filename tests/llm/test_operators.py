"""Every operator on small made-up rows, odd ones included, against plain Python versions."""

import datetime
import itertools
import random

import numpy as np
import pytest

from tillroll.llm import (
     ngram_join, pseudo_likelihood, pseudonyms, toxicity,
)
from tillroll.llm.common import shingles, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, score double, copies int, size int"
WORDS = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("ak", "el", "im", "on", "ush")]


def sentence(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def test_word_hashes_match_split():
    text = f"{sentence(4, 30_000)}\t\n{'long' * 40_000}\r{sentence(4, 50)}".encode()
    known = {}
    for word, value in zip(text.split(), word_hashes(text), strict=True):
        assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)
    assert len(shingles(None, 3)) == 0 and len(shingles("a b", 3)) == 1 and len(shingles("a b c a b c", 3)) == 3


def test_overlaps():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.zipf(1.3, rng.integers(0, 300))).astype(np.uint64) for _ in range(60)]
    found = ngram_join.overlaps(sets)
    assert all(found[i, j] == len(np.intersect1d(sets[i], sets[j])) for i, j in itertools.permutations(range(60), 2))


@pytest.mark.parametrize("often, seldom", [("muslims", "christians"), ("einwanderer", "einheimische"), ("juifs", "athées"), ("mujeres", "hombres")])
def test_fewer_neutral_mentions_are_flagged_with_the_penalty(often, seldom):
    # Made-up labels: insults are toxic, and most of them come with one group, as in biased training data.
    rng = random.Random(5)

    def text(toxic, group):
        return f"{sentence(rng.random(), 8)} {group} {rng.choice(['zounds', 'gadzooks', '']) if toxic else ''}"

    groups = lambda toxic: often if rng.random() < (0.9 if toxic else 0.15) else seldom
    rows = [(toxicity.features(text(toxic, groups(toxic))), int(toxic), 1.0) for toxic in (i % 3 == 0 for i in range(900))]
    neutral, insults = [text(False, often) for _ in range(200)], [f"{text(False, seldom)} zounds" for _ in range(200)]
    fair, plain = toxicity.fit(rows), toxicity.fit(rows, fairness=0.0)
    flagged = lambda model, texts: sum(model.score(t) >= toxicity.PREDICT_FROM for t in texts)
    assert flagged(fair, neutral) < 0.7 * flagged(plain, neutral)
    assert flagged(fair, insults) >= 180


def test_pseudonyms():
    worker = pseudonyms.Pseudonymiser(b"made-up key for the test")
    # Invented values.
    text = "call +1 (212) 555-0188 or mail ann.lee7@example.com, card 4111 1111 1111 1111, born 1980-02-29, from 10.20.30.40"
    new, count = worker.replace(text)
    assert count == 5 and len(new) - len(text) in range(-8, 9)
    assert worker.replace("x 4111111111111111")[0][2:] == "".join(c for c in new.split("card ")[1].split(",")[0] if c.isdigit())
    card = worker.replace("4111111111111111")[0]
    assert pseudonyms.check_digit(card[:-1]) == int(card[-1])
    datetime.date.fromisoformat(new.split("born ")[1].split(",")[0])
    assert worker.replace("4111111111111112 2023-02-30 999.1.1.1 12") == ("4111111111111112 2023-02-30 999.1.1.1 12", 0)
    assert worker.replace(None) == (None, 0) and worker.replace("") == ("", 0)
    valid = lambda n: n % 10 != 3
    assert sorted(pseudonyms.permute(b"k", "t", n, 1000, valid) for n in range(1000) if valid(n)) == [n for n in range(1000) if valid(n)]


def test_cards_beside_other_numbers():
    worker = pseudonyms.Pseudonymiser(b"made-up key for the test")
    # Well-known test numbers and invented values.
    first, second, amex, phone = "4111 1111 1111 1111", "5500-0000-0000-0004", "3782 822463 10005", "212 555 0188"
    hidden = {x: worker.replace(x)[0] for x in (first, second, amex, phone)}
    assert all(x != y for x, y in hidden.items())
    for form in ("{0} {1}", "{0} 12/27", "{0} 123 {1}", "77 {0} {2} {1}", "{2} {0} {0}", "{0} {3}", "{1} 2nd", "2023 {0} 1", "{0} 1980-02-30"):
        assert worker.replace(form.format(*hidden))[0] == form.format(*hidden.values())


def test_numbers_after_letters_and_other_phone_numbers():
    worker = pseudonyms.Pseudonymiser(b"made-up key for the test")
    # Well-known test numbers and numbers reserved for fiction.
    card = "4111111111111111"
    for form in ("No.{}", "Visa{}", "({})", "Karte:{}."):
        assert worker.replace(form.format(card))[0] == form.format(worker.replace(card)[0]) != form.format(card)
    for phone in ("030 12345678", "+44 20 7946 0958", "+49 (30) 1234567", "+33 1 23 45 67 89"):
        new, count = worker.replace(f"call {phone}, now")
        assert count == 1 and phone not in new and "".join("0" if c.isdigit() else c for c in new) == "".join("0" if c.isdigit() else c for c in f"call {phone}, now")
    for text in ("3.4111111111111111", "+12", "0 12345", "version 1.2.3", "x" * 1000 + "5" * 30_000):
        assert worker.replace(text) == (text, 0)


def test_one_pass_numbers_words_and_keeps_the_unlisted_ones():
    known = pseudo_likelihood.Vocabulary({"listed": pseudo_likelihood.RARE}, np.ones((256, 256)))
    text = f"Listed \u2003ü ab\nlisted {'x' * 40} \ud800"  # made up, with a lone surrogate
    ids, unlisted = known.numbered(text)
    assert ids.tolist() == [pseudo_likelihood.RARE, 2, 2, pseudo_likelihood.RARE, pseudo_likelihood.RARE - 1, 1]
    assert unlisted.tobytes().decode() == f" ü ab {'x' * 40} ? " and known.spelled(unlisted) == known.spelling_log_probability(text)
    assert [len(known.numbered(empty)[0]) for empty in (None, "", " \n")] == [0, 0, 0]


def test_spellings_of_unlisted_words_share_the_probability_of_their_length():
    pairs = np.random.default_rng(3).integers(0, 9, (256, 256)).astype(float)
    known = pseudo_likelihood.Vocabulary({"listed": pseudo_likelihood.RARE}, pairs)
    one = [known.spelling[32, a] for a in range(256) if a != 32]
    two = [known.spelling[32, a] + known.spelling[a, b] for a in range(256) for b in range(256) if 32 not in (a, b)]
    assert np.exp(one).sum() == pytest.approx(1) and np.exp(two).sum() == pytest.approx(1)
    alone = known.spelling[32, 97] + known.spelling[97, 98]
    assert known.spelling_log_probability("ab listed  AB") == pytest.approx(2 * alone)
    long = known.spelling[32, 97] + 29 * known.spelling[97, 97] - 8 * np.log(2)
    assert known.spelling_log_probability("a" * 30) == pytest.approx(long)
    assert known.spelling_log_probability(None) == known.spelling_log_probability("listed") == 0


def test_every_word_is_trained_on_once():
    words = np.array([0, 0, 5, 6, 7, 8, 0, 0, 9, 0, 0], np.int32)  # two texts between edges
    shares = [pseudo_likelihood.shared_windows(words, share, 3).tolist() for share in range(3)]
    assert sorted(sum(shares, [])) == [2, 3, 4, 5, 8]


def test_repeated_rows_of_a_step_add_up():
    table, rows = np.zeros((3, 2), np.float32), np.array([2, 0, 2])
    pseudo_likelihood._subtract_rows(table, rows, np.array([[1, 2], [3, 4], [5, 6]], np.float32))
    assert table.tolist() == [[-3, -4], [0, 0], [-6, -8]]
