"""Queries that run the corpus operators on a directory of tables, each taking (spark, data_dir).

Large output values are reported as hashes. Tokenizer files are read from the directory set in the
``TOKENIZER_DIR`` environment variable. The SQL next to a query is its DuckDB reference.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeveil.llm import bpe, quality, urls
from lakeveil.llm.decontamination import flag_contaminated
from lakeveil.llm.documents import limit_arrow_batch_size, store
from lakeveil.llm.lines import LineIndex
from lakeveil.llm.near_duplicates import cluster_near_duplicates
from lakeveil.llm.preferences import classify_quality
from lakeveil.llm.search import SearchIndex
from lakeveil.llm.substrings import remove_repeated_passages
from lakeveil.llm.token_files import (
    load_hf_encoder,
    read_token_files,
    split_folded_words,
    write_token_files,
)
from lakeveil.llm.whitening import fit_whitening, identity_error, is_valid_vector
from lakeveil.operators.sizing import ensure_parallelism
from lakeveil.storage import Storage, get_scratch_root

URL_RULES = (
    urls.UrlRule("allow", "org", "/"),
    urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "example.org", "/en/1"),
    urls.UrlRule("allow", "com", "/fr/"),
    urls.UrlRule("block", "com", "/de/"),
)
END_OF_DOCUMENT_ID = 2
QUALITY_CUTOFF = 0.3
HITS_PER_ITEM = 20
NUM_COMPONENTS = 32


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size and ensure the documents are spread across all cores."""
    limit_arrow_batch_size(docs.sparkSession)
    return ensure_parallelism(docs)


def create_scratch_dir(spark: SparkSession, name: str) -> str:
    """Return a new directory path in shared scratch storage, deleted when the application exits."""
    root = get_scratch_root(spark)
    storage = Storage(spark, root)
    scratch_dir = storage.new_folder(root, "lakeveil-corpus")
    storage.discard_on_exit(scratch_dir)
    return f"{scratch_dir}/{name}"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file, by default under ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and SHA-256 hashes of the ids and the decoded bytes."""
    with_hashes = bpe.encode_and_decode(docs, bpe.read_ranks(ranks_path)).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "ids_sha256": F.sha2("packed_ids", 256),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )
    return with_hashes.drop("packed_ids", "decoded")


def encode_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a multilingual byte-level BPE, and decode it again."""
    ranks_path = get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoded = bpe_round_trip(_documents(spark, data_dir), ranks_path)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def classify_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(_documents(spark, data_dir)).select(
        "doc_id", "class_id"
    )


SIMILAR_PAIRS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT doc_id, shingle, count(*) AS uses, sum(count(*)) OVER (PARTITION BY doc_id) AS total
    FROM (SELECT doc_id, unnest([hash(words[n:n + 4]) FOR n IN range(1, greatest(len(words) - 3, 2))
        ]) AS shingle FROM split) GROUP BY doc_id, shingle)
SELECT a.doc_id AS one, b.doc_id AS other
FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id < b.doc_id
GROUP BY one, other, a.total, b.total
HAVING 9 * sum(least(a.uses, b.uses)) >= 4 * (a.total + b.total)"""


def dedup_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that already appear in an earlier document."""
    deduplicated = remove_repeated_passages(_documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", _hash_kept_text())


_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

DEDUP_SUBSTRINGS_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place
        ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run FROM words),
judged AS (
    SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS is_repeat
    FROM windows),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place
        ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS is_removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's quality metrics and failure bitmask, and apply the standard policy."""
    ledger = quality.write_ledger(
        _documents(spark, data_dir), create_scratch_dir(spark, "ledger")
    )
    return quality.apply_policy(ledger, quality.STANDARD_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failed_bits",
        "policy",
    )


def ablate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and rule, count the documents and words affected by toggling that rule."""
    ledger = quality.write_ledger(
        _documents(spark, data_dir), create_scratch_dir(spark, "ledger")
    )
    return quality.compute_rule_ablations(
        ledger, [quality.BASE_POLICY, quality.STANDARD_POLICY, quality.STRICT_POLICY]
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents, and keep each frequent long line only in the last document containing it."""
    docs = _documents(spark, data_dir)
    index = LineIndex(spark, create_scratch_dir(spark, "lines"))
    index.insert(docs)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", _hash_kept_text())


DEDUP_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
frequent AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
marked AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS is_dropped
    FROM keyed LEFT JOIN frequent USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), ''))
        AS kept_sha256
FROM marked GROUP BY doc_id"""


def withdraw_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents' lines, delete toxic documents from the index, and deduplicate the rest.

    Lines that were only frequent because of the deleted documents are restored. Other frequent
    lines are kept in the last remaining document that contains them.
    """
    docs = _documents(spark, data_dir)
    toxic_ids = load(spark, data_dir, "labels").filter("toxic = 1").select("doc_id")
    index = LineIndex(spark, create_scratch_dir(spark, "lines"))
    index.insert(docs)
    index.delete(toxic_ids)
    cleaned = index.clean(docs).select(
        "doc_id", "n_lines", "n_dropped", _hash_kept_text()
    )
    return cleaned.join(toxic_ids, "doc_id", "left_anti")


WITHDRAW_TOXIC_DOCUMENTS_SQL = DEDUP_LINES_SQL.replace(
    "FROM documents",
    "FROM documents ANTI JOIN (FROM labels WHERE toxic = 1) USING (doc_id)",
)


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and list the matching items."""
    flagged = flag_contaminated(
        _documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "coverage", "item_ids")


def pack_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files, and read each document back from them."""
    limit_arrow_batch_size(spark)
    output_dir = create_scratch_dir(spark, "tokens")
    encoder = load_hf_encoder(
        spark, get_tokenizer_path("word_bpe_49k.json"), split_folded_words
    )
    write_token_files(
        load(spark, data_dir, "documents"), output_dir, encoder, END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id",
        "start",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a preference model trained on 80% of the quality labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    train_labels = load(spark, data_dir, "labels").filter(~held_out)
    grades = train_labels.select("doc_id", F.col("quality").alias("grade"))
    return classify_quality(_documents(spark, data_dir), grades, QUALITY_CUTOFF).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.col("kept").cast("int").alias("predicted"),
        "strength",
    )


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents, and return the top 20 BM25 hits for each benchmark item."""
    items = load(spark, data_dir, "benchmark")
    index = SearchIndex(spark, create_scratch_dir(spark, "index"))
    index.build(_documents(spark, data_dir))
    index.add_pairs(items)
    return index.search(items, HITS_PER_ITEM)


_TERMS_EXPR = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

SEARCH_DOCUMENTS_SQL = f"""
WITH counted AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, {_TERMS_EXPR} AS term FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counted GROUP BY ALL),
norms AS (SELECT doc_id, 75 + 25 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))
        ::BIGINT AS w
    FROM counted GROUP BY term),
scored AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_EXPR} AS term FROM benchmark)
    JOIN weights USING (term) JOIN counted USING (term) JOIN norms USING (doc_id) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= {HITS_PER_ITEM}"""


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise embeddings (scale 64, offset 1,000,000) and whiten them, with one row per coordinate.

    ``deviation`` is a vector's exact squared distance from the mean times ``n`` squared, or null on
    64-bit overflow. Vectors with an element that overflows 64 bits are dropped.
    """
    embeddings = load(spark, data_dir, "embeddings").filter(
        is_valid_vector(F.col("embedding"))
    )
    quantised = F.transform("embedding", _quantise).alias("x")
    vectors = store(embeddings.select("vec_id", quantised)).rows
    model = fit_whitening(vectors, NUM_COMPONENTS, "x")
    whitened = model.whiten(vectors, "x")

    n = F.lit(model.count).cast("long")
    sums = [
        model.count * int(origin) + int(offset)
        for origin, offset in zip(model.origin, model.offsets)
    ]
    scaled_diffs = F.zip_with(
        "x",
        F.lit(list(map(str, sums))).try_cast("array<long>"),
        lambda x, total: F.try_subtract(F.try_multiply(n, x), total),
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    coordinates = whitened.select(
        "vec_id", deviation.alias("deviation"), "whitened"
    ).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return coordinates.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )


def _quantise(entry: Column) -> Column:
    scaled = 64 * entry.cast("double")
    return F.when(F.abs(scaled) < 2.0**63, F.try_add(F.floor(scaled), F.lit(1_000_000)))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_documents(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def _hash_kept_text() -> Column:
    return F.sha2("kept_text", 256).alias("kept_sha256")
