"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages but the last preserve the input columns, including extra columns of any name. An empty
input produces an empty output.

    python corpus_pipeline.py --tables DIR --output DIR
"""

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpanel.cli import run_in_session
from skillpanel.llm.frames import wrap_rows, unwrap_rows
from skillpanel.llm.jobs import SOURCE_WEIGHTS, load_production_vocabulary
from skillpanel.llm.language import identify_languages, train_languages
from skillpanel.llm.minhash import SimilarityConfig
from skillpanel.llm.mixing import assign_cyclic_weights, mix_sources
from skillpanel.llm.near_duplicates import drop_near_duplicates
from skillpanel.llm.packing import assemble_sequences, pack_documents
from skillpanel.llm.suffix_dedup import remove_repeated_bytes
from skillpanel.runtime import materialize_step, repartition_if_small
from skillpanel.sources.tables import read_table, store_table

# Minimum mean match length against the best language; below it, the language is unknown.
MIN_MATCH_BYTES = 1.5


def _wrap_documents(docs: DataFrame, *required_cols: str) -> DataFrame:
    return wrap_rows(docs, **{name: F.col(name) for name in required_cols})


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the identified language and drop documents whose language is unknown.

    The model is trained on the documents' own labels, which may be null. Texts that are null, have
    no letters or use an unknown script are dropped. If there are no labels, all rows are dropped.
    """
    docs = repartition_if_small(docs, "doc_id")
    identified = identify_languages(
        _wrap_documents(docs, "text"), train_languages(docs)
    )
    known = identified.filter(F.col("match_length") >= MIN_MATCH_BYTES)
    return unwrap_rows(known.withColumnRenamed("lang_pred", "lang"), "lang")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% overlap of five-word shingles).

    Duplicate rows are reduced to one. Null ids sort last, and texts without words are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes that occur in an earlier document, and update ``n_chars``.

    Multi-byte characters are never split, and a document is dropped if the removal leaves no words.
    Null ids sort last, rows with the same id are not deduplicated against each other, and null or
    empty texts pass through unchanged.
    """
    # The operator materializes and shuffles whole rows, so avoid duplicating the text in the struct.
    row_without_text = F.col("row").withField("text", F.lit(""))
    deduped = remove_repeated_bytes(
        _wrap_documents(docs, "doc_id", "text").withColumn("row", row_without_text), 50
    )
    remaining = deduped.filter(r"n_removed = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'")
    return unwrap_rows(
        remaining.withColumn("n_chars", F.length("text").cast("long")),
        "text",
        "n_chars",
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to the cyclic weights 5, 2, 1, for at most 3 epochs.

    Repeated documents keep their id. The null source sorts last, and null text counts as zero words.
    """
    wrapped = _wrap_documents(docs, "doc_id", "source", "text")
    return mix_sources(
        wrapped, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 4,096 tokens.

    Returns one row per sequence segment, with its token ids and their checksum. Every row is
    packed, including duplicates and rows with a null id. Null text yields only the end token.
    """
    return pack_documents(docs, load_production_vocabulary()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(stage, spark, docs, sf_dir)
    return docs


def main() -> int:
    """Run the pipeline and write the padded sequences to ``<output>/sequences.parquet``."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument("--tables", required=True, metavar="DIR")
    parser.add_argument("--output", required=True, metavar="DIR")
    args = parser.parse_args()

    def write_sequences(spark: SparkSession) -> None:
        store_table(
            assemble_sequences(run(spark, args.tables)),
            args.output,
            "sequences.parquet",
        )

    return run_in_session(write_sequences)


if __name__ == "__main__":
    sys.exit(main())
