"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

from shelfledger.llm.arrays import to_ragged_bytes
from tests import support

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """digest text_no first_id copies keys key bucket block core part left right links component n_shingles
    start end spans kept bytes size shard slot load rank count word place ids row rows whole label score""".split()


def create_df(spark, rows, layout="doc_id long, text string"):
    """Create a DataFrame with up to three partitions and extra columns that collide with internal column names."""
    df = support.frame(spark, rows, layout).coalesce(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def ragged(texts):
    return to_ragged_bytes(pa.array(texts, pa.binary()))


def prose(seed, words):
    """Generate text from random words, varied enough that accidental overlap between texts is negligible."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 8)))
        for _ in range(words)
    )


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
