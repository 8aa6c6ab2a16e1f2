"""Run the corpus operators with production settings on a directory of ``<name>.parquet`` tables.

Texts and token ids are replaced with CRC-32 checksums, so that results stay small and two runs can
be compared row by row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.chat import format_chats
from clickledger.llm.decontamination import find_leaks
from clickledger.llm.language_id import identify_languages, train_languages
from clickledger.llm.licenses import scan_licenses
from clickledger.llm.neighbours import ProjectedSearch
from clickledger.llm.packing import split_documents, pack_pieces
from clickledger.llm.sharding import assign_shards
from clickledger.llm.simhash import group_near_duplicates
from clickledger.llm.token_files import TokenStore
from clickledger.llm.tokenizing import Vocabulary
from clickledger.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from clickledger.storage.scratch import scratch_folder

SEQUENCE_TOKENS = 4096
NUM_SHARDS = 24
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``<name>.parquet`` table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on 75% of them and holding out the rest."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = identify_languages(docs, train_languages(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences and licence notices in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return ProjectedSearch(neighbours=20).search(
        vectors, vectors.filter("vec_id % 20 = 0")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's sequence and offset."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack ``docs``, replacing each piece's token ids with a checksum to avoid shuffling them."""
    vocabulary = Vocabulary.load(docs.sparkSession, "word_bpe_49k.json", end_id=1)
    pieces = split_documents(docs, vocabulary, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component at a Hamming distance of up to 4."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, with the item and the amount of overlap."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items).drop("text_hash")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, dropping any that prefix another."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the matching rule or terms."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to bit-packed token files, then read back and summarise each document."""
    store = TokenStore(spark, scratch_folder(spark, "tokens").path)
    vocabulary = Vocabulary.load(spark, "byte_bpe_50k.json", end_id=2)
    store.write(read_table(spark, data_dir, "documents"), vocabulary)
    return store.read().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of nearly equal byte size."""
    return assign_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )
