"""Predefined corpus jobs. Each applies one operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size, when

from riskloom.llm.chat import compute_chat_digests, format_chats, decode_chats
from riskloom.llm.exact_dedup import find_exact_duplicates
from riskloom.llm.near_dedup import find_near_duplicates
from riskloom.llm.packing import assign_sequence_ids, tokenize_and_chunk
from riskloom.llm.permutation_index import PermutationIndex
from riskloom.llm.sentencepiece_codec import decode_ids, encode_texts
from riskloom.llm.shingles import Similarity
from riskloom.llm.substring_dedup import find_repeats
from riskloom.llm.toxicity import fit_toxicity, score_toxicity
from riskloom.llm.url_filter import classify_urls
from riskloom.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    resolve_tokenizer_path,
)
from riskloom.llm.wordpiece import count_tokens, read_vocabulary
from riskloom.sources.tables import read_table

END_OF_DOCUMENT_ID = 1
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
NEAR_DUPLICATE_PERCENT = 85
ENCODER_THREADS = 2

URL_RULES_SQL = """
    SELECT * FROM (VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    ) AS rules (host, path, verdict)"""


def labels_to_severity_grades(labels: DataFrame) -> DataFrame:
    """Map label flags to an ordinal grade: 0 (clean), 1 (toxic) or 2 (toxic and low quality)."""
    grade = col("toxic") * when(col("quality") == 0, 2).otherwise(1)
    return labels.select("doc_id", grade.alias("grade"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the labelled documents and predict every document's expected severity."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, labels_to_severity_grades(read_table(spark, data_dir, "labels"))
    )
    is_toxic = (col("p_toxic") > 0.5).alias("toxic")
    return score_toxicity(docs, model).select(
        "doc_id", "severity", "p_toxic", "grade", is_toxic
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, WordPiece tokens and unknown words in each document."""
    vocabulary = read_vocabulary(resolve_tokenizer_path(SENTENCEPIECE_FILE))
    token_counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(urls, spark.sql(URL_RULES_SQL)).drop("url")


def build_packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's sequence assignment, with a checksum in place of token ids."""
    docs = read_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(BYTE_BPE_FILE), END_OF_DOCUMENT_ID
    )
    sequences = assign_sequence_ids(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return sequences.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "bucket",
    )


def find_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find 20 approximate nearest neighbours for every 20th id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    neighbours = PermutationIndex.build(embeddings).search(queries, NUM_NEIGHBOURS)
    return neighbours.orderBy("query_id", "rank")


def report_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def build_chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each conversation to token ids, a loss mask and formatted text."""
    return format_chats(
        read_table(spark, data_dir, "conversations"),
        resolve_tokenizer_path(BYTE_BPE_FILE),
    )


def audit_chats(turns: DataFrame) -> DataFrame:
    """Format conversations, decode them from their token ids and masks, and compute digests."""
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE_FILE)
    return compute_chat_digests(
        decode_chats(format_chats(turns, tokenizer_path), tokenizer_path)
    )


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, Similarity(NEAR_DUPLICATE_PERCENT))


def encode_sentencepiece_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document, checking parity with `sentencepiece` and round-trip decoding."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_FILE)
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_texts(
        docs.select("doc_id", "text"), model_path, threads=ENCODER_THREADS
    )
    return decode_ids(encoded, model_path, threads=ENCODER_THREADS).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        "parity",
        (col("decoded") == coalesce("text", lit(""))).alias("round_trip"),
    )


def report_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats earlier text, with a hash of the remaining text."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
