"""Helpers for building small test corpora. All text is synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ce di fo gu ha ké li mo nü pa ri so tu ve wa".split()
FUNCTION_WORDS = "the of and to in is that with".split()

# Names that the operators use for their intermediate and output columns.
INTERNAL_COLUMN_NAMES = """row_hash found unwanted kept copy_no keep start end count rank block chunk bucket lot ticket slice
row owner repository signature digest words shares metadata label score ids length component_id length_before""".split()


def prose(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    words = [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        )
        for _ in range(n_words)
    ]
    return " ".join(words) + "."


def replace_random_words(text: str, fraction: float, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"x{rng.randrange(1000)}" if rng.random() < fraction else word
        for word in text.split(" ")
    )


def create_documents_df(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, "en", *(rest or ["web"]), text and len(text) or 0)
        for doc_id, text, *rest in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENT_SCHEMA).coalesce(3)


def make_edge_case_rows():
    """Return rows covering nulls, empty and blank texts, duplicate rows and ids, extreme ids and a very long text."""
    return [
        (1, None, None),
        (2, ""),
        (3, " \n\t "),
        (4, prose(4)),
        (4, prose(4)),
        (5, prose(5)),
        (5, prose(55)),
        (None, prose(6)),
        (None, None, None),
        (-(2**63), "naïve 😀 \x00 text"),
        (2**63 - 1, prose(7, 120_000)),
    ]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in INTERNAL_COLUMN_NAMES),
        "1 AS `dotted.name`",
    )


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples in a deterministic, null-safe order."""
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def sort_rows(rows):
    return sorted(rows, key=repr)
