"""Queries that run each operator with its production settings on a directory of corpus tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    xxhash64,
)

from tallymap.llm import bpe, sharding, token_files
from tallymap.llm.cross_entropy import cross_entropy_difference
from tallymap.llm.decontamination import find_contamination
from tallymap.llm.examples import is_held_out, sample_labelled_examples
from tallymap.llm.frames import flag_matching_ids, configure_text_session
from tallymap.llm.pii.detector import fit_detector, with_pii_spans
from tallymap.llm.pii.made_up import generate_synthetic_examples
from tallymap.llm.pii.patterns import BASE_KINDS
from tallymap.llm.quality_classifier import fit_classifier, score_quality
from tallymap.llm.quality_rules import with_quality_predictions
from tallymap.llm.signals import with_signals
from tallymap.llm.simhash import find_near_duplicate_groups
from tallymap.llm.toxicity import fit_toxicity, with_toxicity
from tallymap.staging import new_temp_path, stage

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SHARDS = 8


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table."""
    return configure_text_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def cross_entropy_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between the documents labelled good and the whole corpus."""
    docs = flag_matching_ids(
        _read_texts(spark, sf_dir),
        _read_training_labels(spark, sf_dir).filter("quality = 1"),
        "good",
    )
    return cross_entropy_difference(docs, col("good")).withColumn(
        "held_out", is_held_out()
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages. Held-out labels are excluded from training."""
    docs = _read_texts(spark, sf_dir)
    model = fit_toxicity(
        sample_labelled_examples(docs, _read_training_labels(spark, sf_dir), "toxic")
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return with_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "passages"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, with a count and digest of the matching items."""
    contamination = find_contamination(
        _read_texts(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being good.

    Documents have no URL, so source and language are used as host and path.
    """
    docs = read_corpus_table(spark, sf_dir)
    classifier = fit_classifier(
        sample_labelled_examples(docs, _read_training_labels(spark, sf_dir), "quality")
    )
    return score_quality(docs, classifier, col("source"), col("lang")).withColumn(
        "held_out", is_held_out()
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the strict pattern matches."""
    annotated = with_pii_spans(
        _read_texts(spark, sf_dir), fit_detector(generate_synthetic_examples(spark))
    )
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return annotated.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's signals, rule-based quality score and ``kept`` flag."""
    return with_quality_predictions(
        stage(with_signals(_read_texts(spark, sf_dir)).drop("text"))
    )


def shard_assignments(
    spark: SparkSession, sf_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and keeping identical texts adjacent."""
    checksum = coalesce(crc32(col("text").cast("binary")), lit(0)).alias("text_crc32")
    group_key = xxhash64("text").alias("group")
    records = _read_texts(spark, sf_dir).select(
        "doc_id", sharding.text_size().alias("size"), checksum, group_key
    )
    assigned = sharding.assign_shards(records, shards, col("size"), col("group"))
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    encoded = bpe.encode_and_decode(
        _read_texts(spark, sf_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return encoded.select("doc_id", "n_tokens", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    """Return SHA-256 columns for the token ids and decoded text produced by :func:`bpe.encode_and_decode`."""
    return [
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_file_index(
    spark: SparkSession,
    sf_dir: str,
    out: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token files, and read back each document's offset, token count and checksum."""
    out = out or new_temp_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        _read_texts(spark, sf_dir), out, tokenizer_path, END_OF_DOCUMENT, by_word=True
    )
    tokenized = token_files.read_token_files(spark, out)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("packed_ids").alias("ids_crc32")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
