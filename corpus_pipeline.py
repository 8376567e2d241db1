"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full
output of the previous stage. Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from frostline import storage
from frostline.llm import importance
from frostline.llm.jaccard_join import drop_near_duplicates
from frostline.llm.line_dedup import remove_similar_lines
from frostline.llm.mixing import mix_sources
from frostline.llm.packing import pack_documents
from frostline.llm.queries import read_table, get_tokenizer_path


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled good as the target distribution."""
    return importance.filter_resampled(
        docs, importance.target_from_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents with no words left."""
    return remove_similar_lines(docs, keep_empty=False)


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into sequences."""
    return pack_documents(docs, get_tokenizer_path())


STAGES = [
    ("quality_resampling", select_quality),
    ("line_dedup", dedupe_lines),
    ("jaccard_join", dedupe_documents),
    ("source_mixing", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks with their ids.

    Each stage reads the previous stage's output from Parquet in shared storage.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (final_stage_name, final_stage) = STAGES
    with storage.ScratchSpace(spark, "corpus") as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return storage.materialize(final_stage(spark, docs, sf_dir), final_stage_name)
