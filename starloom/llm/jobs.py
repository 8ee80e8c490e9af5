"""Jobs that run each corpus operator on a full table in a corpus directory, using production settings."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from starloom.llm.bpe import encode
from starloom.llm.chat import Template, format_conversations, with_text_parts
from starloom.llm.decontamination import find_contamination
from starloom.llm.frames import assign_fold, literal_table
from starloom.llm.language import fit_language_model, identify_languages
from starloom.llm.quality import fit_quality_model, score_quality
from starloom.llm.simhash import near_duplicate_groups
from starloom.llm.substring_dedup import remove_duplicate_substrings
from starloom.llm.top_k import quantize_embedding, top_inner_products
from starloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from starloom.llm.vocabulary import Vocabulary

MIN_QUALITY = 0.3
VECTOR_SCALE = 256
QUERY_ONE_IN = 50
NEIGHBOURS = 5
# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(sf_dir).rstrip('/')}/{name}.parquet")


def get_sql_definition(job: Callable) -> str:
    """Return the equivalent DuckDB SQL for a job. Requires a ``.sql`` file named after the job."""
    return Path(__file__).with_name(f"{job.__name__}.sql").read_text(encoding="utf-8")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, training on labels from four folds and holding out the fifth."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = assign_fold(5) == 0
    model = fit_quality_model(
        docs,
        read_table(spark, sf_dir, "labels").filter(~is_held_out),
        metadata=["n_chars"],
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, model, ["doc_id"]).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the chat template to every conversation, with a loss mask over the assistant turns."""
    return format_conversations(
        with_text_parts(read_table(spark, sf_dir, "conversations"))
    )


def chat_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format conversations of plain ``text`` turns, parse them back, and hash the turns and loss-span text."""
    formatted = col("formatted")
    parsed_df = format_conversations(with_text_parts(turns), template).select(
        "conv_id",
        template.read_turns(formatted).alias("turns"),
        template.read_loss_text(formatted, col("loss_spans")).alias("loss"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more, keeping the first occurrence, and hash the remaining text."""
    deduped_df = remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), keep=["doc_id"]
    )
    n_spans = size("removed").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, training on three folds and holding out the fourth."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = assign_fold(4) == 2
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out)), ["doc_id"]
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and hash the token ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    vocabulary = Vocabulary.load(tokenizer_file)
    return encode(
        docs, vocabulary, packed=True, round_trip=True, keep=["doc_id"]
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantized inner product, excluding self-matches."""
    vector = quantize_embedding("embedding", VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(
        vectors.filter(col("vec_id") % QUERY_ONE_IN == 0), vectors, NEIGHBOURS
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List documents containing an exact or edited copy of a benchmark item, with the item id and matched span."""
    return find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page according to the longest matching URL rule."""
    rules = literal_table(
        spark, URL_RULES, "host: string, path: string, verdict: string"
    )
    return apply_url_rules(
        read_table(spark, sf_dir, "pages").select("page_id", "url"), rules
    ).drop("url")
