"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "a<|endoftext|>b <|startoftext|> <|endoftext",
    "É ́x  y  z's 'll ΣΑΣ. İx,\n\n  q \x1c \x85 \x00 été",
    "  x  \r\n y\t. ,a.b 12,345.6 don't 漢字かな 🙂🙂 привет, Straße ǅ ʹa",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 2000) -> str:
    """Generate a text of random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("aenstélkro"[int(digit)] for digit in str(word_id * 7))
        for word_id in word_ids
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents covering null, empty, unusual and very long texts, duplicate rows, and duplicate or null IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS, start=1000))
    duplicate = (2001, generate_text(2, 60))
    null_id_rows = [(None, generate_text(4, 40)), (None, None)]
    return [
        *rows,
        (2000, generate_text(1, 30_000)),
        duplicate,
        duplicate,
        (2001, generate_text(3, 50)),
        *null_id_rows,
    ]


def documents(spark, rows, partitions: int = 2):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, (*row, "en"))) for row in rows],
        DOCUMENTS_SCHEMA,
    )
    return spark.createDataFrame(table).repartition(partitions)


def row_multiset(df, *columns) -> Counter:
    """Collect the rows of `df` into a Counter of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
