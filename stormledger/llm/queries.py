"""Queries that run each operator on its full input table with production settings.

Results contain checksums instead of text and token ids, so they are compact and easy to compare
across runs. Call the operators directly to get the text, spans, ids and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    transform,
    xxhash64,
)

from stormledger.llm import columns, mixing, packing, sharding, token_files, url_filter
from stormledger.llm.exact_dedup import find_exact_duplicates
from stormledger.llm.identifiers import PII_TYPES
from stormledger.llm.near_dedup import find_near_duplicates
from stormledger.llm.neighbours import nearest_neighbours
from stormledger.llm.pii import find_pii
from stormledger.llm.tokenizing import ID_TYPE, tokenizer_file
from stormledger.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
)
from stormledger.operators.joins import skew_safe_join
from stormledger.sources.tables import table_path
from stormledger.workspace import output_path

NUM_SHARDS = 24

NUM_NEIGHBOURS = 20
QUERY_ID_STEP = 20

TOKEN_FILE_TOKENIZER = "word_bpe_49k.json"
TOKEN_FILE_END_ID = 2

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
PACKING_WINDOW = 1024

LISTED_URLS = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_held_out() -> Column:
    """Flag the deterministic 25% of ids whose labels are held out from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def fit_model_on_stored_labels(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the stored documents and labels, excluding the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity_model(read_corpus_table(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    scored = fit_model_on_stored_labels(spark, data_dir).score(
        read_corpus_table(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication retains it."""
    return find_near_duplicates(read_corpus_table(spark, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th id, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return nearest_neighbours(embeddings, queries, NUM_NEIGHBOURS)


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back and summarise each document."""
    folder = output_path(spark, output_dir, "tokens")
    tokenizer_path = tokenizer_file(TOKEN_FILE_TOKENIZER, tokenizer_dir)
    docs = read_corpus_table(spark, data_dir)
    token_files.write_token_files(docs, folder, tokenizer_path, TOKEN_FILE_END_ID)
    return token_files.read_token_files(spark, folder).select(
        "doc_id",
        "start",
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write size-balanced shards with identical texts adjacent, and return the assignments."""
    docs = read_corpus_table(spark, data_dir)
    sharded = sharding.assign_shards(docs, NUM_SHARDS, key=xxhash64(columns.text()))
    return sharding.write_shards(
        sharded, output_path(spark, output_dir, "shards")
    ).select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(columns.text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained when deduplicating on whitespace-normalised text."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces that fit the context window, each with a token id checksum."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.split_into_pieces(
        docs, tokenizer_path, PACKING_END_ID, PACKING_WINDOW
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = training_pieces(read_corpus_table(spark, data_dir), tokenizer_dir)
    return packing.place_pieces(pieces.drop("ids"), PACKING_WINDOW)


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, formatted as ``kind:start:end``.

    The per-type counts and ``base_sha256`` cover only unobfuscated matches. ``spans`` also
    includes the obfuscated matches, which are counted in ``n_disguised``.
    """
    spans = col("spans")
    plain_spans = F.filter(spans, lambda span: ~span.disguised)

    def count_spans(pii_type: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span.kind == pii_type)).cast(
            "long"
        )

    return find_pii(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(count_spans(pii_type).alias(f"n_{pii_type}") for pii_type in PII_TYPES),
        sha2(_format_spans(plain_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
        (size(spans) - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mix that downweights the largest sources."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "source")
    return mixing.schedule_sources(docs, mixing.balanced_weights(docs))


def _labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Join URLs to labels on the path's trailing doc id, blocking toxic or low-quality pages."""
    path = url_filter.url_path(col("url"))
    doc_id = regexp_extract(path, r"/([0-9]+)(?:/|\.html?)?$", 1).try_cast("long")
    is_blocked = (col("toxic") == 1) | (col("quality") == 0)
    return skew_safe_join(
        pages.select("url", doc_id.alias("doc_id")),
        labels.select("doc_id", is_blocked.alias("blocked")),
        ["doc_id"],
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block pages by curated rules, falling back to rules mined from those and labels."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labelled_urls = _labelled_urls(pages, read_corpus_table(spark, data_dir, "labels"))
    curated_rules = url_filter.build_url_rules(spark, LISTED_URLS)
    return url_filter.classify_urls(pages, curated_rules, labelled_urls).drop("url")
