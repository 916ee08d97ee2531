"""Builders for small test corpora. All texts and languages in these tests are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka lo mi ta ne ru so pa".split(),
    "bb": "sch ein ung ber ach üt keit zö".split(),
    "cc": "да ли мо же ст во ну ры".split(),
}

# Extra columns whose names collide with the operators' internal or output columns.
COLLIDING_COLUMN_NAMES = (
    "row_key document ballot kept component node shard block bits count score guess spans "
    "text_sha256 start offset language perplexity group_size n_words"
).split() + ["odd.name"]

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(COLLIDING_COLUMN_NAMES, pa.string())
)


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with unique placeholders."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def document(doc_id: int | None, text: str | None, lang: str | None = "aa") -> dict:
    fields = {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "n_chars": len(text) if text else None,
    }
    return dict.fromkeys(SCHEMA.names, "extra") | fields


def edge_case_documents() -> list[dict]:
    """Build edge cases: nulls, empty or very long texts, duplicate rows/IDs, unusual characters."""
    duplicate = document(9005, generate_text(9005, 60))
    return [
        document(9000, None),
        document(9001, ""),
        document(9002, " \t\n\x0b\x0c\r "),
        document(9003, "12345 ... 67", None),
        document(9004, generate_text(9004, 120_000)),
        duplicate,
        duplicate,
        document(9006, generate_text(9006, 55)),
        document(9006, generate_text(9007, 58, "bb"), "bb"),
        document(None, generate_text(9008, 52)),
        document(None, generate_text(9009, 3), None),
        document(None, None, None),
        document(-(2**63), "x" * 20_000),
        document(
            2**63 - 1, "Ünï  code 😀   it's\x00 <|endoftext|>!  \n\n  日本語\x1f "
        ),
    ]


def write_corpus(folder: Path, records: list[dict], files: int = 3) -> str:
    """Write ``documents.parquet``, dealt over several files."""
    (folder / "documents.parquet").mkdir(parents=True)
    for part in range(files):
        table = pa.Table.from_pylist(records[part::files], SCHEMA)
        pq.write_table(table, folder / "documents.parquet" / f"{part}.parquet")
    return str(folder)


def create_corpus_df(
    spark: SparkSession, folder: Path, records: list[dict]
) -> DataFrame:
    return spark.read.parquet(f"{write_corpus(folder, records)}/documents.parquet")


def read_sample_documents(folder: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
