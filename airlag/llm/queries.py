"""Predefined queries that run the operators on a directory of tables, with equivalent SQL where possible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from airlag.llm.bpe import BytePairCodec
from airlag.llm.exact_search import exact_top_k
from airlag.llm.jaccard_join import jaccard_groups
from airlag.llm.line_dedup import dedup_lines
from airlag.llm.mixing import plan_mix
from airlag.llm.permutation_index import PermutationIndex
from airlag.llm.quality import score_quality, get_trusted_doc_ids
from airlag.llm.token_counts import PieceAutomaton, count_tokens
from airlag.llm.tokenizer_files import tokenizer_file
from airlag.llm.warc import archive_pages, page_inventory
from airlag.scratch import new_scratch_path
from airlag.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
BPE_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"

_QUERY_PREDICATE = "vec_id % 100 = 0"


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and return their inventory. Defaults to a new shared scratch directory."""
    archive_dir = archive_dir or new_scratch_path(spark, "warc")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return page_inventory(spark, archive_dir)


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN min(page_id) OVER (PARTITION BY payload_digest) END AS first_id
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN first_id < page_id THEN 'revisit' ELSE 'response' END AS record_type,
    nullif(first_id, page_id) AS refers_to, url
FROM firsts
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and its ``keep`` flag."""
    trusted_ids = get_trusted_doc_ids(read_table(spark, data_dir, "labels"))
    scored = score_quality(read_table(spark, data_dir, "documents"), trusted_ids)
    return scored.select("doc_id", "lang", "perplexity", "max_perplexity", "keep")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus from each document."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "text", "n_lines", size("removed_lines").alias("n_removed")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words each document contributes to a corpus-sized mix, with source weights cycling 5, 2, 1."""
    mix_plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    codec = BytePairCodec.from_file(tokenizer_file(BPE_FILE, tokenizer_dir))
    return codec.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    components = jaccard_groups(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id")


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 4, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM overlapping JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, return the top 10 other vectors by integer inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return exact_top_k(embeddings.filter(_QUERY_PREDICATE), embeddings, k=10)


HIGHEST_INNER_PRODUCTS_SQL = """
WITH whole AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, return 10 approximate nearest neighbours from a permutation index of all vectors."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter(_QUERY_PREDICATE), k=10
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy subword tokens and unknown words in each document."""
    automaton = PieceAutomaton.from_sentencepiece(
        tokenizer_file(PIECE_FILE, tokenizer_dir)
    )
    token_counts = count_tokens(read_table(spark, data_dir, "documents"), automaton)
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown_words")
