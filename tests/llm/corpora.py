"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
from itertools import product

from pyspark.sql.functions import create_map, lit

from tests.helpers import make_df

SCHEMA = "doc_id long, text string, source string"
SYLLABLES = "ba de ki lo mu na pe ri so tu vé zü".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
# Synthetic stems used as placeholders for real insults.
INSULT_STEMS = ("grox", "fwych")

EDGE_CASE_ROWS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c ", "b"),
    (None, "a row without an id", "a"),
    (None, None, None),
    (9004, "One", "é"),
    (9005, "the same row twice", "a"),
    (9005, "the same row twice", "a"),
    (9005, "another text under that id", "B"),
    (-7, "ÀÉ 漢字\u00a0no\u2003break\x1c\x85 😀 İſK \x00 end", ""),
]
# Names that collide with output or intermediate columns (including case variants), plus names that need quoting.
CLASHING_NAMES = (
    "row key result Size score unique words tokens blob fingerprint group queue copy position piece shard slot "
    "host verdict overlaps kept label draw _key_hash _word a.b input:text"
).split()


def make_prose(seed, num_words):
    """Generate a text of ``num_words`` random words, with shorter words weighted more heavily."""
    weights = [1 / (rank + 20) for rank in range(len(VOCABULARY))]
    return " ".join(random.Random(seed).choices(VOCABULARY, weights, k=num_words))


def make_toxic_text(seed, num_words, suffixes=SYLLABLES[:8]):
    """Generate prose in which every 30th word is an insult stem with a random suffix."""
    rng = random.Random(seed)
    words = make_prose(seed, num_words).split()
    words[::30] = [rng.choice(INSULT_STEMS) + rng.choice(suffixes) for _ in words[::30]]
    return " ".join(words)


def make_corrupted_text(seed, num_words):
    """Generate deliberately corrupted prose with symbol noise, all caps or repeated words, depending on the seed."""
    words = make_prose(seed, num_words).split()
    if seed % 3 == 2:
        return " ".join(words[i // 6] for i in range(num_words))
    return " ".join(word.upper() + "!!" if seed % 3 else word + "###" for word in words)


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text, source)`` rows; ``source`` defaults to "web" if omitted."""
    return make_df(spark, SCHEMA, [(*row, "web")[:3] for row in rows])


def labels(spark, rows):
    return make_df(spark, "doc_id long, label int", rows)


def with_clashing_columns(df):
    extra_columns = {name: lit("mine") for name in CLASHING_NAMES}
    return df.withColumns(
        extra_columns | {"tags": create_map(lit("k"), lit(1)), "nothing": lit(None)}
    )
