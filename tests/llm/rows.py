"""Small document tables with the odd rows that every operator has to handle."""

import random

WORDS = "the a of river stone house light walk green paper Sound, over under twelve 42 naïve déjà 日本語 x_y it's".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(n: int, seed: int = 0) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(400)) for _ in range(n))


def odd_texts() -> list:
    """Null, empty, blank, unusual white space, special strings, repeated and very long texts."""
    return [None, "", " ", "\n\n", "a", "two  spaces\tand more   \x1c x\r\n", "<|endoftext|> in a text<|endoftext|>",
            "é é ́ İ ΑΣ", "same text here", "same text here", "x" * 9000, prose(3000, 1), prose(9000, 2),
            "it's we'll 'tis don't", "   leading and trailing   "]


def documents(spark, texts: list):
    rows = [(i, text, "en", "hot", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
