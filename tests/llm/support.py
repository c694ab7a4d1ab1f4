"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

# Names that collide with the operators' intermediate and output columns, including uppercase and dotted names.
CLASHING_COLUMNS = """
    row id key size TARGET copy_no site lines kept boilerplate n_lines_removed score clauses reading counts votes
    n_words fingerprint component_id block shard seed ids sample_no label hash a.b
""".split()

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no\xa0break space \U0001f600 İ ǅ\x00",
    "\n\nlines\r\n\nlines\r\n",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed, n_words=120):
    """Generate sentences of random words mixed with English stop words, a few sentences per line."""
    rng = random.Random(seed)
    stop_words = "the of and to in is that was".split()

    def sample_word():
        return (
            rng.choice(stop_words)
            if rng.random() < 0.25
            else "".join(rng.choices("aeinorstlé", k=6))
        )

    separators = (
        ".\n" if i % 30 == 0 else ". " if i % 10 == 0 else " "
        for i in range(1, n_words)
    )
    return (
        "".join(sample_word() + separator for separator in separators).capitalize()
        + sample_word()
        + "."
    )


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame from the rows, adding CLASHING_COLUMNS filled with a sentinel value."""
    extra_schema = ", ".join(f"`{name}` string" for name in CLASHING_COLUMNS)
    padded_rows = [(*row, *["theirs"] * len(CLASHING_COLUMNS)) for row in rows]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(padded_rows, 3), f"{schema}, {extra_schema}"
    )
