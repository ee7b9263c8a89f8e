"""Queries that run each operator with production settings on a full table in a source directory.

These are reports: they reduce token ids and deduplicated texts to counts and digests that can be compared between
runs. Call the operators directly to get the texts, spans and ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.bpe import BytePairCodec, read_ranks
from civiclake.llm.chunks import resolve_tokenizer_path
from civiclake.llm.corpus import assign_fold, read_table, to_utf8_bytes
from civiclake.llm.exact import mark_exact_duplicates
from civiclake.llm.jaccard import mark_near_duplicates
from civiclake.llm.main_text import fit_content_shares, extract_main_text
from civiclake.llm.packing import tokenize_and_split, pack
from civiclake.llm.quality import fit_quality_rules, score_quality
from civiclake.llm.repeats import remove_repeats
from civiclake.llm.scoring import score_documents
from civiclake.llm.urls import Rule, parse_host_and_path, classify_urls
from civiclake.operators.skew import salted_join, spread

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and the CRC-32 of its token ids."""
    docs = spread(read_table(spark, source_dir, "documents"), "doc_id")
    pieces = tokenize_and_split(
        docs, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with a Jaccard similarity of at least 0.8 on five-word shingles."""
    return mark_near_duplicates(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document with context-tree and word-unigram models, both trained on nine of ten folds."""
    return score_documents(
        read_table(spark, source_dir, "documents"),
        held_out=assign_fold("doc_id", 10) == 0,
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit quality rules with the labels of one of three folds held out, then score every document."""
    docs = read_table(spark, source_dir, "documents")
    held_out = assign_fold("doc_id", 3) == 1
    model = fit_quality_rules(
        docs, read_table(spark, source_dir, "labels").filter(~held_out)
    )
    scored_df = score_quality(spread(docs, "doc_id"), model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "objection"
    )


def token_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec(
        spark, read_ranks(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    )
    docs = spread(read_table(spark, source_dir, "documents"), "doc_id")
    return docs.select("doc_id", codec.round_trip("text").alias("trip")).select(
        "doc_id",
        F.size("trip.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("trip.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more found in an earlier document; return counts and a digest of the rest."""
    return remove_repeats(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page's URL as allow or block using the static rules, falling back to its path template.

    The last number in a page's path is the id of its document. The page is labelled bad if that document
    is labelled toxic or low quality, and is unlabelled if the document has no label.
    """
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        parse_host_and_path("url")[1], "(?<![0-9])([0-9]++)[^0-9]*+$", 1
    ).try_cast("bigint")
    is_bad = F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1))
    labels = (
        read_table(spark, source_dir, "labels")
        .groupBy("doc_id")
        .agg(is_bad.alias("is_bad"))
    )
    labelled_df = salted_join(
        pages.withColumn("doc_id", doc_id),
        labels,
        ["doc_id"],
        spread_by=["page_id", "url"],
    )
    classified_df = classify_urls(labelled_df, F.col("is_bad"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages that explicitly mark their main content."""
    pages = spread(read_table(spark, source_dir, "pages"), "page_id")
    texts = pages.select(
        "page_id",
        "url",
        extract_main_text("html", fit_content_shares(pages)).alias("text"),
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    marked_df = mark_exact_duplicates(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )
    return marked_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2(to_utf8_bytes("text"), 256).alias("text_sha256"),
    )
