"""Helpers for building small document DataFrames and synthetic test text."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from creditmart.session import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row set signals stratum kept runs remaining text_hash lines block hits spans words ids rank "
    "size digest score clauses candidates found count position slice segment component_id x y"
).split()


def make_documents(spark, texts):
    """Build a documents DataFrame from texts (numbered from 0) or (doc_id, text) pairs."""
    pairs = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0) for doc_id, text in pairs
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return create_literal_df(spark, rows, schema).coalesce(2)


def make_labels(spark, label_col, rows):
    return create_literal_df(spark, rows, f"doc_id long, {label_col} int")


def make_benchmark(spark, rows):
    return create_literal_df(spark, rows, "item_id long, text string").coalesce(2)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")))


def read_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir)}


def collect_by_doc_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, num_words):
    rng = random.Random(seed)
    return ["".join(rng.choices("bcdfgjmpqvxz", k=5)) for _ in range(num_words)]


def generate_text(seed, num_words):
    return " ".join(generate_words(seed, num_words))


def apply_random_edits(words, num_edits, rng):
    """Return a copy of `words` with `num_edits` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"edit{rng.randrange(10**6)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, words[index]]]
        )
    return words


def assert_no_udfs_or_cross_joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
