"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from careatlas.llm.tasks import read_tokenizer_json
from careatlas.operators.frames import create_small_dataframe

# Syllables for synthetic languages; related pairs (en/de and fr/es) share some.
SYLLABLES = {
    "en": "th er ing ou sh wh ea ly en an".split(),
    "de": "sch ung ei ch keit ü ver tz en an".split(),
    "fr": "eau oi é ç aux ment que tion la de".split(),
    "es": "ción ñ rr ado ez ll os ue la de".split(),
}
# Column names that the operators use internally.
CLASHING_NAMES = """
    row _row key at kind start end value rank spans _spans _found found size node low high _id part
    _slot _run _plan _struct s words tokens tie draw vector group owner secret count step turns
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "same text twice",
    "same text twice",
    "it's  we'll 'Tis\n\n\nnext   line \n",
    "naïve café\xa0 ß 😀 漢字 \u2003 x\u2028 \x1c\x00 \ufeff",
    "a <|endoftext|> b<|endoftext|><|endoftext|> <|endof",
]


def generate_text(num_words: int, seed: object, language: str = "en") -> str:
    """Generate lowercase words in a synthetic language, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``doc_id``, ``text`` and optional ``lang``, ``source``."""
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    return create_small_dataframe(spark, rows, schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names need quoting or could collide with an operator's internal columns."""
    extra_columns = [
        name for name in (*CLASHING_NAMES, "a.b c") if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def load_reference_tokenizer() -> Tokenizer:
    """Load the default tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_str(read_tokenizer_json(None))


def assert_no_python_udfs(plans: Iterable[str]) -> None:
    """Assert that none of the plans sends rows to a Python worker."""
    python_nodes = ("EvalPython", "InPandas", "InArrow")
    assert not [plan for plan in plans if any(node in plan for node in python_nodes)]
