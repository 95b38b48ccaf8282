"""Queries that apply each operator to a full table in a data directory, as functions of ``(spark, data_dir)``.

Where an operator's output is as large as the corpus, the query returns digests of it instead.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm import pii, secret_scan, toxicity
from varve.llm.bpe import round_trip_texts
from varve.llm.collocations import mine_collocations
from varve.llm.conversations import repair_conversations
from varve.llm.decontamination import drop_contaminated, find_contamination
from varve.llm.jaccard import jaccard_components
from varve.llm.licenses import find_licenses
from varve.llm.maxscore import dense_to_terms, top_inner_products
from varve.llm.packing import PackingConfig, pack_documents
from varve.llm.pieces import read_tokenizer
from varve.llm.pii_examples import generate_training_examples
from varve.llm.rabitq import build_index, find_nearest_neighbours
from varve.llm.sharding import assign_hilbert_shards
from varve.llm.spans import format_spans
from varve.sources.raw import get_raw_path

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
TRAINING_PACKING_CONFIG = PackingConfig(end_id=1, capacity=2_048)
NUM_SHARDS = 24

# Selects the 25% of documents that are held out from model training.
HOLDOUT_PREDICATE = "crc32(cast(doc_id AS string)) % 4 = 2"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``, such as ``documents`` (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(get_raw_path(data_dir, table_name))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~F.expr(HOLDOUT_PREDICATE))
    return toxicity.fit_on_documents(read_table(spark, data_dir, "documents"), labels)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of every 100th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 100 = 0"), k=10
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic span offsets and holdout flag."""
    scored_df = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    offsets = F.transform(
        "toxicity.spans", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return scored_df.select(
        "doc_id",
        F.expr(HOLDOUT_PREDICATE).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= toxicity.TOXICITY_THRESHOLD)
        .cast("int")
        .alias("predicted"),
        F.array_join(offsets, ",").alias("spans"),
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th embedding, with components quantized to steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "terms", dense_to_terms("embedding", 64)
    )
    return top_inner_products(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 85% Jaccard similarity over four-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), words=4, percent=85
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    return round_trip_texts(
        read_table(spark, data_dir, "documents"), read_tokenizer(WORD_TOKENIZER_FILE)
    ).select(
        "doc_id",
        F.size("tokens.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences, with a checksum of its token IDs."""
    docs = read_table(spark, data_dir, "documents")
    packed_df = pack_documents(
        docs, read_tokenizer(BYTE_TOKENIZER_FILE), TRAINING_PACKING_CONFIG
    )
    return packed_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards with equal row counts, clustered by language, source and length.

    Only those three columns are clustering keys, so identical texts may land in different shards. Null text is
    treated as empty.
    """
    cluster_cols = ["lang", "source", "n_chars"]
    text = F.coalesce("text", F.lit(""))
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        *cluster_cols,
    )
    return assign_hilbert_shards(
        metadata_df, cluster_cols, NUM_SHARDS, ties=["doc_id"]
    ).select(
        *["doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot"],
        *[F.lit(None).cast("int").alias("grown_shard"), "curve_index"],
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the credentials detected in each document."""
    findings_df = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return _summarize_spans(findings_df, secret_scan.PATTERNS)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with their spans."""
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("notices").cast("bigint").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
        F.array_max("notices.containment").alias("best_containment"),
        format_spans("notices", "license").alias("spans"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the email addresses, IP addresses, card numbers and phone numbers detected in each document."""
    findings_df = pii.find_pii(
        read_table(spark, data_dir, "documents"),
        pii.fit_tagger(generate_training_examples(spark)),
    )
    return _summarize_spans(findings_df, pii.PII_PATTERNS)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    collocations_df = mine_collocations(read_table(spark, data_dir, "documents"))
    return collocations_df.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "total": "n"}
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word 10-gram overlap with the benchmark, with a digest of the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.by_document().select(
        *["doc_id", "n_words", "n_hit"],
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join(
            F.transform("spans", lambda span: F.concat_ws(":", span.start, span.end)),
            ",",
        ).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leaked benchmark item with its longest exact match in the documents and the match location."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).by_item()


def decontaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that share no word 10-gram with the benchmark, keeping all columns."""
    return drop_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversation turns after the minimum-cost edits that make user and assistant roles alternate."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).turns


QUERIES = (
    nearest_embeddings,
    toxicity_scores,
    best_inner_products,
    near_duplicate_components,
    bpe_round_trip,
    packed_sequences,
    document_shards,
    secret_findings,
    license_findings,
    personal_data_findings,
    phrase_collocations,
    benchmark_overlaps,
    benchmark_leaks,
    decontaminated_documents,
    repaired_conversations,
)


def _summarize_spans(findings_df: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Return per-kind counts and a digest of the regex matches, along with all spans."""
    regex_spans = F.filter("spans", lambda span: span.by_pattern)
    counts = {
        kind: F.size(regex_spans) - F.size(F.array_remove(regex_spans["kind"], kind))
        for kind in kinds
    }
    return findings_df.select(
        "doc_id",
        *[count.cast("bigint").alias(f"n_{kind}") for kind, count in counts.items()],
        F.sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
