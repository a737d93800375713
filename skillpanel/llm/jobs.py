"""Jobs that run each corpus operator with its production settings on a folder of tables.

The jobs report row-level results, with checksums in place of the large text and token id columns
that the operators return.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpanel.llm.collision_search import find_nearest_neighbours
from skillpanel.llm.exact_search import quantize_embeddings, find_top_inner_products
from skillpanel.llm.language import identify_languages, train_languages
from skillpanel.llm.minhash import SimilarityConfig
from skillpanel.llm.mixing import assign_cyclic_weights, plan_mixture
from skillpanel.llm.near_duplicates import find_near_duplicate_groups
from skillpanel.llm.packing import pack_documents
from skillpanel.llm.phrase_dedup import remove_repeated_phrases
from skillpanel.llm.sharding import assign_shards, stored_size_bytes
from skillpanel.llm.suffix_dedup import remove_repeated_bytes
from skillpanel.llm.tokens import Vocabulary
from skillpanel.llm.toxicity import score_toxicity, train_toxicity
from skillpanel.llm.words import normalize_whitespace, word_count
from skillpanel.runtime import materialize, repartition_if_small
from skillpanel.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3


def load_production_vocabulary() -> Vocabulary:
    """Load the lowercase word tokenizer from ``$TOKENIZER_DIR``, with end-of-document id 2."""
    return Vocabulary.load("word_bpe_49k.json", end_id=2, by_words=True)


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set, whose labels must not be trained on."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"), "doc_id")


def exact_top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 integer inner products for every 20th embedding, quantized in steps of 1/64."""
    vectors = quantize_embeddings(read_table(spark, folder, "embeddings"), scale=64)
    return find_top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document with cyclic source weights 5, 2, 1 and up to 3 epochs."""
    docs = _read_documents(spark, folder)
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_mixture(
        sizes_df,
        assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS),
        F.col("size"),
        max_epochs=3,
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = _read_documents(spark, folder).select("doc_id", "text")
    model = train_toxicity(
        docs, read_table(spark, folder, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% similarity of four-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, folder), SimilarityConfig(shingle_words=4, percent=80)
    )


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents, ordered by id, to 16 shards of nearly equal size in bytes."""
    manifest = read_table(spark, folder, "documents").select(
        "doc_id",
        stored_size_bytes("text").alias("size"),
        F.expr("crc32(nvl(text, '')) AS text_crc32"),
    )
    sharded_df = assign_shards(
        materialize(manifest), 16, ["doc_id", "text_crc32"], F.col("size")
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in training sequences of up to 4,096 tokens."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"), load_production_vocabulary()
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with models trained without the holdout set."""
    docs = _read_documents(spark, folder)
    predictions_df = identify_languages(docs, train_languages(docs.filter(~held_out())))
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find 5 approximate nearest neighbours by cosine similarity for every 50th embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def repeated_phrase_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once and summarize each document."""
    deduplicated_df = remove_repeated_phrases(
        _read_documents(spark, folder).select("doc_id", "text"), min_words=35
    )
    digest = F.sha2(normalize_whitespace("text"), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarize each document."""
    docs = _read_documents(spark, folder).select("doc_id", "text")
    return remove_repeated_bytes(docs, min_bytes=50, whole_characters=False).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(nvl(text, X''), 256) AS kept_sha256",
    )


JOBS = (
    exact_top_matches,
    source_mixture,
    toxicity_scores,
    near_duplicate_components,
    byte_balanced_shards,
    packed_pieces,
    language_predictions,
    approximate_neighbours,
    repeated_phrase_removal,
    repeated_byte_removal,
)
