"""Small synthetic corpora for tests."""

import random

SCHEMA = "doc_id bigint, text string"

# Covers null and duplicate ids, null/empty/blank text, a duplicate row and multi-byte characters.
EDGE_CASE_ROWS = [
    (None, "a text without an id"),
    (None, None),
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c "),
    (-4, "one row given twice over"),
    (-4, "one row given twice over"),
    (-4, "the same id with another text"),
    (-5, "Ünï cödé 文字 🙂 \x00   \x85 end"),
]

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "key",
    "size",
    "count",
    "line",
    "kept",
    "spans",
    "shard",
    "id",
    "a.b",
)


def generate_text(rng: random.Random, n_words: int, words_per_line: int = 12) -> str:
    """Generate lines of random pseudo-words mixed with English stop words."""
    tokens = [
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.25
            else "".join(
                rng.choices("bdgklmnprst", k=1) + rng.choices("aeioulnrs", k=4)
            )
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Replace up to ``n_replacements`` randomly chosen words with random tokens."""
    words = text.split(" ")
    for _ in range(n_replacements):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_dataframe(spark, rows, schema: str = SCHEMA, partitions: int = 3):
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(partitions)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    ).checkpoint()


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)
