"""Small test corpora. All text is synthetic."""

import random
import zlib

import numpy as np
from pyarrow import parquet
from pyspark.sql.functions import lit

from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    score kept level stratum fingerprint component_id words length offset size shard count first
    block word ids _chosen _identity _rewritten _lane
""".split()


def generate_prose(seed, n_words):
    """Generate sentences of random pseudo-words, with 40 words per paragraph."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "de",
        "ki",
        "lo",
        "mu",
        "ne",
        "or",
        "pa",
        "ré",
        "su",
        "ta",
        "ung",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    ]
    separators = (
        ".\n" if n % 40 == 0 else ". " if n % 10 == 0 else " "
        for n in range(1, n_words + 1)
    )
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "ÉCOLE École x 😀 漢字 \x00 a b <|endoftext|> it's  #1\n\n"),
    (6, generate_prose(6, 60)),
    (6, generate_prose(6, 60)),
    (7, generate_prose(6, 60)),
    (-8, generate_prose(8, 30_000)),
    (2**62, "x" * 3000),
    (None, generate_prose(9, 25)),
]


def make_corpus(spark, records, clashing=False):
    """Create a three-partition DataFrame from records of `doc_id`, `text` and optional `lang`."""
    docs = make_df(
        spark, "doc_id bigint, text string, lang string", records
    ).repartition(3)
    return docs.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS} if clashing else {}
    )


def read_sample_rows(data_dir):
    table = parquet.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def ascii_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def ids_crc32(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())
