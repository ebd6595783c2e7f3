"""Near-duplicate classes of random texts against a comparison of all pairs."""

import random
from collections import Counter

from romiflow.llm import near_dedup


def shingles(text):
    """Five-word runs in order, each with the number of equal ones before it."""
    words, seen, out = text.split(), Counter(), []
    for k in range(max(1, len(words) - 4)):
        run = tuple(words[k : k + 5])
        out.append((run, seen[run]))
        seen[run] += 1
    return out


def in_order(a, b):
    """Length of the longest sequence that both lists hold in order."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for k, y in enumerate(b, 1):
            last, row[k] = row[k], last + 1 if x == y else max(row[k], row[k - 1])
    return row[-1]


def alike(a, b):
    if len(set(a) & set(b)) < 0.8 * len(set(a) | set(b)):
        return False
    shared = in_order(a, b)
    return shared >= 0.8 * (len(a) + len(b) - shared)


def test_classes_equal_those_of_all_pairs(spark):
    chance = random.Random(5)
    word = lambda: f"w{chance.randrange(900)}"
    passage, texts = [word() for _ in range(60)], []
    for group in range(16):
        text = [word() for _ in range(chance.randrange(30, 140))]
        text = passage + text if group % 3 == 0 else text
        for _ in range(4):
            texts.append(" ".join(text))
            for _ in range(chance.randrange(4)):  # each change touches up to five shingles
                at = chance.randrange(len(text))
                text = text[:at] + [word()] * chance.randrange(3) + text[at + 1 :]
    texts += [texts[0], "", "one", "one"]
    chance.shuffle(texts)

    runs, smallest = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if alike(runs[a], runs[b]) and smallest[a] != smallest[b]:
                low, high = sorted((smallest[a], smallest[b]))
                smallest = [low if x == high else x for x in smallest]

    got = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(smallest))
    assert {r.doc_id: r.class_size for r in got} == {k: smallest.count(c) for k, c in enumerate(smallest)}
