"""From raw documents to training tokens in five stages.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last
preserve the input columns. Every result is written to Parquet before the next stage reads it, so losing
an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when

from starloom.llm.bpe import encode
from starloom.llm.decontamination import decontaminate
from starloom.llm.frames import with_doc_keys, restore_doc_columns
from starloom.llm.jobs import read_table
from starloom.llm.language import UNDETERMINED, fit_language_model, identify_languages
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.substring_dedup import remove_duplicate_substrings
from starloom.llm.vocabulary import Vocabulary
from starloom.session import build_session, materialized, scratch_table
from starloom.sources.tables import publish

# Keep a document if its predicted language is at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or match none of the languages labelled in ``lang``.

    If no document has a ``lang`` there are no training labels, so every document containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(with_doc_keys(docs), model, ["text", "rest"])
    is_known_language = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return restore_doc_columns(predictions.filter(is_known_language), docs.columns)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates, including exact duplicate rows."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings, recompute ``n_chars``, and drop documents left blank as a result.

    Documents with nothing removed pass through unchanged, even if they are null or empty.
    """
    keyed_docs = with_doc_keys(docs).select(col("rest.doc_id"), "text", "rest")
    deduped = remove_duplicate_substrings(
        keyed_docs, whole_characters=True, keep=["text", "rest"]
    )
    is_modified = col("n_removed") > 0
    deduped_text = col("kept").cast("string")
    deduped = deduped.filter(~is_modified | deduped_text.rlike(r"\S")).withColumn(
        "text", when(is_modified, deduped_text).otherwise(col("text"))
    )
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length("text")).otherwise(col("rest.n_chars"))
        deduped = deduped.withColumn("rest", col("rest").withField("n_chars", n_chars))
    return restore_doc_columns(deduped, docs.columns)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table; null and empty documents are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, and flag whether the tokens decode to the original.

    Null text is treated as empty and produces no tokens.
    """
    encoded = encode(
        with_doc_keys(docs), Vocabulary.load(), round_trip=True, keep=["text", "rest"]
    )
    validated = encoded.withColumn(
        "round_trip_ok", col("decoded") == coalesce("text", lit(""))
    )
    passthrough_columns = [name for name in docs.columns if name.lower() != "text"]
    return restore_doc_columns(
        validated, passthrough_columns, ["token_ids", "n_tokens", "round_trip_ok"]
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the remaining documents, tokenized.

    With ``out_dir``, each stage's result is published there under the stage name. Otherwise, intermediate
    results are scratch tables in the session's shared directory, each deleted once the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as cleanup_stack:
        for name, stage in STAGES:
            with cleanup_stack.pop_all():
                result = stage(spark, docs, sf_dir)
                if out_dir:
                    docs = publish(result, out_dir, name)
                else:
                    is_last = name == STAGES[-1][0]
                    docs = (
                        materialized(result)
                        if is_last
                        else cleanup_stack.enter_context(scratch_table(result))
                    )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--source", required=True, help="the corpus folder")
    parser.add_argument(
        "--out", required=True, help="where to publish each stage's result"
    )
    options = parser.parse_args()
    tokens = run(build_session(), options.source, options.out)
    tokens.selectExpr(
        "count(*) AS documents",
        "sum(n_tokens) AS tokens",
        "every(round_trip_ok) AS lossless",
    ).show()


if __name__ == "__main__":
    main()
