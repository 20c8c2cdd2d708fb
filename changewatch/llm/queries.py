"""Queries that run each operator with production settings, given ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``benchmark`` and ``embeddings`` as ``NAME.parquet``. Large
outputs are reported as checksums so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from changewatch.llm.decontamination import flag_contaminated
from changewatch.llm.identifiers import KINDS
from changewatch.llm.language_id import identify_language, train_identifier
from changewatch.llm.language_model import score_texts, train_language_model
from changewatch.llm.packing import PackingConfig, pack_documents, explode_pieces
from changewatch.llm.pii import find_personal_data
from changewatch.llm.sharding import assign_shards, record_size
from changewatch.llm.simhash import SimHashConfig, near_duplicate_groups
from changewatch.llm.tokens import tokenizer_file
from changewatch.llm.vector_search import is_valid_vector, top_k_inner_products
from changewatch.sources.scratch import new_scratch_path

N_SHARDS = 24
TOKENIZER = "word_bpe_49k.json"
PACKING = PackingConfig(end_id=2, length=4096)
SIMHASH = SimHashConfig(shingle_words=3, max_distance=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 size-balanced shards. ``slot`` is the position within the shard."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
    )
    map_dir = new_scratch_path(spark, "slot-map")
    sharded = assign_shards(
        records, map_dir, N_SHARDS, ["doc_id", "text_crc32"], col("size")
    )
    return sharded.select(
        *records.columns,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each document piece in the packed 4,096-token sequences."""
    docs = read_table(spark, data_dir, "documents")
    return summarize_pieces(
        pack_documents(docs, tokenizer_file(TOKENIZER), PACKING)
    ).drop("token_ids")


def summarize_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into pieces, each with its token IDs and their checksum."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), SIMHASH)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability, holding out one seventh from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(7)
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return score_texts(docs, model, keep=["doc_id", "held_out"]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one quarter from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(4)
    )
    model = train_identifier(docs.filter(~col("held_out")))
    predicted = docs.select(
        "doc_id", "held_out", identify_language(col("text"), model).alias("best")
    )
    return predicted.select("doc_id", "held_out", "best.*").withColumnsRenamed(
        {"lang": "lang_pred", "confidence": "score"}
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its seed spans."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_seeds(kind: str) -> Column:
        count = size(F.filter(seed_spans, lambda span: span.kind == kind))
        return count.cast("long").alias(f"n_{kind}")

    seed_spans = F.filter("spans", lambda span: span.is_seed)
    return find_personal_data(read_table(spark, data_dir, "documents")).spans.select(
        "doc_id",
        *map(count_seeds, KINDS),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbors of every 50th vector, quantized in steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").filter(
        is_valid_vector(col("embedding"))
    )
    quantized = transform("embedding", lambda x: floor(x.cast("double") * 256))
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    return top_k_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""


def _is_held_out(n_folds: int) -> Column:
    """Flag documents in the holdout fold. Documents with a null ID are never held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return fold.eqNullSafe(2).alias("held_out")
