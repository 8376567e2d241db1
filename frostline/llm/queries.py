"""Predefined queries. Each applies one operator, with its defaults, to a full table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from frostline.llm import importance, url_filter
from frostline.llm.embedding_dedup import near_duplicate_vectors
from frostline.llm.exact_dedup import find_duplicate_groups
from frostline.llm.jaccard_join import find_near_duplicate_groups
from frostline.llm.line_dedup import similar_line_report
from frostline.llm.mixing import plan_mix
from frostline.llm.packing import pack_documents
from frostline.llm.substring_dedup import find_duplicate_spans

TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path() -> str:
    """Return the path of the default tokenizer, in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier 100-byte substring, and a digest of the remaining text."""
    return find_duplicate_spans(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near duplicates of earlier lines removed, and the number of lines removed."""
    return similar_line_report(read_table(spark, data_dir, "documents"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 2048-token sequences, with a checksum of its token ids."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), get_tokenizer_path()
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by ``URL_RULES``, falling back to a tree model trained on hosts labeled by blocklist terms."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.train(url_filter.label_by_terms(pages))
    return url_filter.classify_urls(pages, model, URL_RULES).drop("url")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labeled good, and report whether importance resampling selects it."""
    documents = read_table(spark, data_dir, "documents")
    target = importance.target_from_labels(
        documents, read_table(spark, data_dir, "labels")
    )
    return importance.resample(documents, target)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights 1, 2 and 3 assigned round-robin."""
    return plan_mix(read_table(spark, data_dir, "documents"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group within its label, at a cosine similarity of 0.93."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained for that group."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))
