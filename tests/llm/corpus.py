"""Small test corpora. All texts, including any PII, are synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SYLLABLES = "ba de ki lo mu ne po ra su ti vé wo za chü".split()
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ("", "n", "ren")]

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        "\t\x0b\x0c\r",
        "one",
        "One TWO",
        "a a a a a a a",
        "x\nx\n \n \nx\r\nx",
    ),
    *(
        "nul\0byte in words",
        "no\xa0break wide\x85space \x1c sep",
        "ÉCOLE école İ ß ΣΑΣ",
        "😀 😀😀 漢字 かな é",
    ),
    *(
        "it's they'LL don't ''s",
        "a<|endoftext|>b <|endoftext|> <|ENDOFTEXT|> <|startoftext|>",
        "  lead and trail  ",
    ),
    *(
        "#*$%&|<> !!! ... 12345 3.14",
        "y" * 30_000,
        " ".join(["long text, again."] * 4000),
    ),
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id row row_key key count size group range fingerprint first component node score passages spans n_words kept "
    "quality computed original redacted shard slot record label target host path token_ids decoded n_tokens odd.name"
).split()


def prose(seed, words=120):
    """Generate sentences from synthetic words and English stop words."""
    rng = Random(seed)
    tokens = [
        rng.choice(
            ["the", "of", "and", "with", "that"] if rng.random() < 0.2 else VOCABULARY
        )
        for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    )


def make_low_quality_text(seed, words=120):
    """Generate prose corrupted in one of three ways, selected by ``seed``."""
    tokens = prose(seed, words).split()
    corrupted_texts = [
        " ".join(word + "$$$" for word in tokens),
        " | ".join(word for word in tokens if len(word) > 4),
        " ".join(word.upper() + "!!" for word in tokens),
    ]
    return corrupted_texts[seed % 3]


def make_edge_case_rows():
    """Return (ID, text) rows covering nulls in both fields, a duplicate row, a duplicate ID and extreme IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS + [prose(seed) for seed in range(12)]))
    return rows + [
        rows[-1],
        (rows[-2][0], prose(90)),
        (None, prose(91)),
        (None, None),
        (2**63 - 1, "z"),
        (-5, "q r"),
    ]


def make_documents_df(spark, rows, clashing=False):
    """Build a documents DataFrame from (ID, text) rows, adding ``CONFLICTING_COLUMNS`` if ``clashing`` is set."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table).coalesce(2)
    return (
        docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})
        if clashing
        else docs
    )


def write_corpus(folder, rows, benchmark=(), labels=()):
    """Write the documents, benchmark and labels tables to ``folder`` as Parquet and return its path."""
    documents = [
        (
            id_,
            text,
            "en" if i % 7 else None,
            f"src{i % 3}" if i % 5 else None,
            None if text is None else len(text),
        )
        for i, (id_, text) in enumerate(rows)
    ]
    int64, string = pa.int64(), pa.string()
    tables = {
        "documents": (
            documents,
            {
                "doc_id": int64,
                "text": string,
                "lang": string,
                "source": string,
                "n_chars": int64,
            },
        ),
        "benchmark": (benchmark, {"item_id": int64, "text": string}),
        "labels": (
            labels,
            {"doc_id": int64, "quality": pa.int32(), "toxic": pa.int32()},
        ),
    }
    for name, (records, fields) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in records], pa.schema(fields)
        )
        pq.write_table(table, Path(folder, f"{name}.parquet"))
    return str(folder)


def read_rows(folder):
    """Read (ID, text) rows from the documents table in ``folder``."""
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_sql(folder, sql):
    """Run a DuckDB query on the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def has_same_rows(actual, expected):
    """Return whether a DataFrame contains exactly the expected rows, ignoring order."""
    return sorted(map(tuple, actual.collect()), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
