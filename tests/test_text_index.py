"""Substring search by index, compared with looking into every text."""

import random

from agora.operators.text_index import contains_all, piece_index


def both(spark, texts, searches, **more):
    t = spark.createDataFrame(texts, "id bigint, text string")
    s = spark.createDataFrame(searches, "seq bigint, words array<string>")
    index = piece_index(t) if more.get("stored") else None
    got = sorted(tuple(r) for r in contains_all(t, s, index).collect())
    want = sorted((q, i) for q, words in searches for i, text in texts
                  if words and text is not None and all(w in text for w in words))
    return got, want


def test_short_words_odd_letters_and_ends(spark):
    texts = [(1, "abcab"), (2, ""), (3, None), (4, "a"), (5, "ab"), (6, "x👍🏽y zß"), (7, "Abc\nab c"), (8, "👍")]
    searches = [(1, ["a"]), (2, ["ab"]), (3, ["cab"]), (4, ["abcab", "b"]), (5, ["👍"]), (6, ["👍🏽y"]), (7, ["ß"]), (8, []),
                (9, ["zzz", "a"]), (10, ["c\na"]), (11, ["A"]), (12, ["abcabc"])]
    got, want = both(spark, texts, searches)
    assert want and got == want


def test_random_texts_with_a_stored_index(spark):
    rng = random.Random(5)
    texts = [(i, "".join(rng.choices("abc é👍", k=rng.randrange(30)))) for i in range(300)]
    searches = [(i, list({"".join(rng.choices("abcé👍", k=rng.randrange(1, 6))) for _ in range(rng.randrange(1, 4))}))
                for i in range(80)]
    got, want = both(spark, texts, searches, stored=True)
    assert want and got == want
