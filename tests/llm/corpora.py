"""Small test corpora. All texts, insults and copyright lines here are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    " Two\tWORDS ",
    "a b c",
    "É é İ ß ΣΑΣ 😀   no split \x00 \x1c \u0085 end",
    "x x x x x x\nx x x x x x\n\n \nx x x x x x\r\n",
    "#1 <b>100%</b> & $5 | *",
    "y" * 50_000,
]
# Names that collide with the operators' intermediate columns or need special handling in SQL.
CLASHING_COLUMNS = """
    words body key amount range before label member leader pool block tokens quota row scan serial
    units trains coded id content axis_0 lines windows hashes own:text c0 _salt a.b a`b
""".split()
_SYLLABLES = "ba de ki lo mu na pe ri so tu va we".split()
_COMMON_WORDS = "the a is of and to in was".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(seed: int, length: int = 120) -> str:
    """Generate sentences that mix synthetic words with common English words."""
    rng = random.Random(seed)
    parts = []
    for _ in range(length):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else synthetic_word
        starts_sentence = not parts or parts[-1][-2] == "."
        parts.append(
            (word.title() if starts_sentence else word)
            + rng.choice([" "] * 14 + [". ", ".\n"])
        )
    return "".join(parts).strip()


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    clean_text = prose(seed, 60 + seed % 90)
    corrupted_texts = (
        clean_text.replace(" ", "### "),
        clean_text.replace(" ", "!! ").upper(),
        clean_text.replace(" ", " | "),
    )
    return corrupted_texts[seed % 3]


def table(texts, ids=None, sources=None) -> pa.Table:
    ids = list(range(len(texts)) if ids is None else ids)
    langs = [("en", "fr", None)[i % 3] for i in range(len(texts))]
    sources = sources or [f"site{i % 4}" for i in range(len(texts))]
    char_counts = [None if text is None else len(text) for text in texts]
    return pa.table([ids, list(texts), langs, sources, char_counts], schema=SCHEMA)


def make_documents(spark: SparkSession, texts, ids=None, sources=None) -> DataFrame:
    return spark.createDataFrame(table(texts, ids, sources))


def make_labels(spark: SparkSession, column: str, pairs) -> DataFrame:
    return spark.createDataFrame(list(pairs), f"doc_id long, {column} int")


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build edge cases: unusual and long texts, null/duplicate IDs, duplicate and all-null rows."""
    texts = [*EDGE_CASE_TEXTS, prose(1, 60_000), prose(2), prose(3), prose(4)]
    rows = table(texts, [*range(len(texts) - 2), None, 0])
    null_row = pa.table([[None]] * len(SCHEMA), schema=SCHEMA)
    return spark.createDataFrame(
        pa.concat_tables([rows, rows.slice(len(texts) - 3, 1), null_row])
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
