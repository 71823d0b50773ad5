"""Prepare a table of documents for training: filter, deduplicate, decontaminate and tokenize.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` holds the input tables.
All but the last preserve the input schema. Empty input produces empty output, null text is treated
as empty, and text is never truncated. Extra columns pass through unchanged, even if their names
collide with an operator's output columns; the last stage drops them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeveil.llm.decontamination import drop_contaminated
from lakeveil.llm.lines import LineIndex
from lakeveil.llm.near_duplicates import drop_near_duplicates
from lakeveil.llm.quality import filter_by_policy
from lakeveil.llm.queries import (
    bpe_round_trip,
    load,
    prepare_documents,
    create_scratch_dir,
    get_tokenizer_path,
)
from lakeveil.operators.checkpoints import ScratchTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the standard quality policy, including those with null or empty text.

    Rows are evaluated independently, so those with a null or duplicate id are kept if they pass.
    """
    return filter_by_policy(prepare_documents(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove frequent long lines from all but their last document, and update ``n_chars``.

    Every row is kept, even if all its lines are removed. Duplicate rows count as one document.
    A row with no lines removed, such as one with a null id or text, is returned unchanged.
    """
    df = prepare_documents(docs).select(
        "doc_id", "text", F.struct("*").alias("document")
    )
    index = LineIndex(spark, create_scratch_dir(spark, "lines"))
    index.insert(df)
    updated_document = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_document = updated_document.withField("n_chars", n_chars)
    document = F.when(F.col("n_dropped") > 0, updated_document).otherwise(
        F.col("document")
    )
    return index.clean(df).select(document.alias("document")).select("document.*")


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Null-id rows are all kept."""
    return drop_near_duplicates(prepare_documents(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item, including those with a null or duplicate id."""
    return drop_contaminated(prepare_documents(docs), load(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's id and ``token_ids``, with digests of the tokens and the decoded bytes.

    Every input row produces an output row, including duplicates and rows with a null id.
    """
    ranks_path = get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    return bpe_round_trip(
        prepare_documents(docs.select("doc_id", "text")), ranks_path
    ).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = load(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = ScratchTable(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs
