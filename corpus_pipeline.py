"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, decontamination, redaction, encoding.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All stages except the last
preserve their input columns, regardless of column names. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymap.llm import bpe
from tallymap.llm.decontamination import drop_contaminated
from tallymap.llm.frames import configure_text_session
from tallymap.llm.pii.detector import fit_detector, redact
from tallymap.llm.pii.made_up import generate_synthetic_examples
from tallymap.llm.quality_rules import drop_low_quality
from tallymap.llm.queries import (
    BYTE_TOKENIZER,
    read_corpus_table,
    round_trip_digests,
    resolve_tokenizer_path,
)
from tallymap.llm.simhash import drop_near_duplicates
from tallymap.staging import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicates are kept or dropped together."""
    configure_text_session(spark)
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Null and empty texts form a single group."""
    configure_text_session(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    configure_text_session(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. Rows without PII, including null texts, are unchanged."""
    configure_text_session(spark)
    return redact(docs, fit_detector(generate_synthetic_examples(spark)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row into ``packed_ids``, with digests of the ids and decoded text. Null text yields no ids."""
    configure_text_session(spark)
    encoded_df = bpe.encode_and_decode(
        docs.select("doc_id", "text"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return encoded_df.select("doc_id", "n_tokens", *round_trip_digests(), "packed_ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
