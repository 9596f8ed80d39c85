"""Helpers for building small test corpora. All texts here are synthetic."""

import os
import random

import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "a",
    "Two words",
    "  padded   text \n\n",
    "I'm sure they've said it's 12,345.6%!",
    "naïve café\u00a0 crème \u2003brûlée İ",
    "日本語のテキスト、そして中文。",
    "🙂🙂 👩‍👩‍👧 e\u0301",
    "nul\x00byte \x1c\x1f \x85 line\u2028break",
    "<|endoftext|>",
]


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def create_docs_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)


def write_table_dir(df, tmp_path, name="documents"):
    """Write a DataFrame as a Parquet table under ``tmp_path`` and return that data directory."""
    df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def generate_prose(seed, n_words):
    """Generate sentences of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu ser tan vel or is um bré dü".split()

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice("the of and to in a is it on as by at".split())
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    suffixes = ["."] + [""] * 11
    return (
        " ".join(generate_word() + rng.choice(suffixes) for _ in range(n_words)).rstrip(
            "."
        )
        + "."
    )


def with_conflicting_columns(df, *names):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))
