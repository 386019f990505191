"""Small document tables made up for the tests, and plain-Python forms of the operators' rules."""

import hashlib
import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size long, n int"


def prose(seed, n, words=("river", "stone", "The", "of", "märz", "Éclair", "walk", "blue", "hill", "song")):
    pick = random.Random(seed)
    return " ".join(pick.choice(words) + pick.choice(["", "", "s", "ing", ","]) + str(pick.randrange(40)) for _ in range(n))


def rows():
    """Copies, near copies, shared lines and passages, odd texts, repeated rows and clashing column names."""
    base, passage = prose(1, 120), prose(2, 40)
    texts = [base, base.replace(" ", "  "), base + " more", prose(3, 60) + " " + passage + " end",
             passage + " " + prose(4, 50), None, "", " \t\n", "one two", "One  two", "x", "\n\n",
             "Released under the MIT License.\nrest", "GNU General Public License, version 3", "é b \x1c c",
             "<|endoftext|> it's e.g. 12-3 ''", prose(5, 6000), "word " * 90]
    texts += [f" Shared LINE\t\n{prose(10 + i, 12)}" for i in range(11)]
    found = [(i * 3, t, "en", [None, "a", "b", "c"][i % 4], len(t or ""), "r", 7, 1) for i, t in enumerate(texts)]
    return [*found, found[0], found[5], (None, base, None, None, 0, None, None, None), (None, "lone", "en", "a", 4, "", 1, 1)]


def table(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def ordered(found):
    return sorted((tuple(r) for r in found), key=str)
