"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Output and intermediate column names used by operators, plus some that are awkward to quote.
CONFLICTING_COLUMNS = [
    *"key group id digest weight signature n_shingles kept score clauses n_words n_hit".split(),
    *"hit_words removed_lines kept_bytes n_bytes token_ids N_TOKENS site line payload".split(),
    *(
        "_added",
        "_key_hash",
        "_salt",
        "_0",
        "a.b",
        "document",
        "perplexity",
        "contaminated",
    ),
]


def generate_text(seed, num_words, vocab_size=5000):
    """Generate random text with a skewed distribution: a few frequent words and many rare ones."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def replace_random_words(text, seed, num_replacements):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"e{seed}x{index}"
    return " ".join(words)


_COMMON_TEXT = generate_text(1, 80)

EDGE_CASE_ROWS = [
    (5, _COMMON_TEXT, "en", "a"),
    (5, _COMMON_TEXT, "en", "a"),
    (5, generate_text(2, 60), "en", "b"),
    (-(2**63), _COMMON_TEXT.upper(), "de", "c"),
    (2**63 - 1, _COMMON_TEXT, None, None),
    (None, _COMMON_TEXT, "en", "d"),
    (None, None, None, None),
    (6, None, "en", "a"),
    (7, "", "en", "a"),
    (8, " \t\r\n\v\f ", "en", "a"),
    (9, "One", "en", "a"),
    (10, "one", "en", "b"),
    (11, "  Ünï cödé ΟΔΟΣ İ é ́ 漢字 🙂🙂 \x00\x1f ▁ a▁  b\u0085c\n\n", "xx", "e"),
    (12, "<s> it's <|endoftext|>1234 </s> <0x41> <unk> #*$%&|<>", "en", "e"),
    (13, generate_text(3, 40_000) + "\n" + _COMMON_TEXT, "en", "f"),
    (14, "la " * 5000 + "x" * 20_000, "en", "f"),
]


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows, optionally with language and source."""
    return table(spark, [(*row, "en", "a")[:4] for row in rows], DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    """Add columns to ``df`` whose names may cause collisions or quoting errors."""
    return df.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def collect_row_counts(df, *columns):
    """Collect ``columns`` as a multiset of tuples, converting arrays and structs to tuples too."""
    return Counter(map(frozen, df.select(*columns).collect()))


def frozen(value):
    if isinstance(value, (list, tuple, Row)):
        return tuple(map(frozen, value))
    return bytes(value) if isinstance(value, bytearray) else value


def find_true_runs(flags):
    """Return the ``(start, end)`` of each maximal run of true values."""
    boundaries = [
        i for i, (a, b) in enumerate(zip([False, *flags], [*flags, False])) if a != b
    ]
    return tuple(zip(boundaries[::2], boundaries[1::2]))
