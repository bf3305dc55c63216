"""Test helpers for generating synthetic text and small document DataFrames."""

import random
import re
from contextlib import contextmanager

from pyspark.sql import functions as F

from isoclime.session import create_small_dataframe
from tests.support import get_executed_plan

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "key",
    "salt",
    "key_hash",
    "count",
    "line",
    "shard",
    "node",
    "found",
    "pattern",
    "dotted.name",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
_VOCABULARY = [
    a + b + c for c in ("", *_SYLLABLES) for a in _SYLLABLES for b in _SYLLABLES
]
_WEIGHTS = [1 / (rank + 20) for rank in range(len(_VOCABULARY))]


def generate_text(seed: int, num_words: int = 80) -> str:
    return " ".join(random.Random(seed).choices(_VOCABULARY, _WEIGHTS, k=num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark, texts, ids=None):
    return create_small_dataframe(
        spark,
        zip(range(len(texts)) if ids is None else ids, texts),
        "doc_id long, text string",
    )


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_preserved(rows) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


@contextmanager
def only_built_ins(spark, monkeypatch):
    """Fail if a DataFrame stored or collected in the block uses a Python UDF, cross join or nested loop join."""
    df, plans = spark.range(0), []

    def capture_plans(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args):
            plans.append(get_executed_plan(get_df(self)))
            return original(self, *args)

        patch.setattr(cls, method_name, wrapper)

    with monkeypatch.context() as patch:
        capture_plans(type(df), "checkpoint", lambda x: x)
        capture_plans(type(df), "collect", lambda x: x)
        capture_plans(type(df.write), "parquet", lambda writer: writer._df)
        yield
    assert plans and not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )
