"""Predefined corpus reports over a data directory, with equivalent SQL where available.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
The SQL targets DuckDB and expects views with the same names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from demandlab.llm import frames
from demandlab.llm.boilerplate import MIN_SITES, remove_boilerplate
from demandlab.llm.decontamination import find_contamination
from demandlab.llm.exact_dedup import find_exact_duplicates
from demandlab.llm.near_dedup import find_near_duplicates
from demandlab.llm.packing import pack_documents
from demandlab.llm.quality import QualityModel, fit_quality_model
from demandlab.llm.repeats import remove_repeats
from demandlab.llm.sharding import assign_shards
from demandlab.llm.tokenizing import tokenizer_path
from demandlab.llm.url_filter import classify_urls
from demandlab.runtime import create_small_dataframe

SHARDS = 40
BYTES_PER_RECORD = 16
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_holdout() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels in ``data_dir``, holding out 20% of the ids."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    scores = quality_model(spark, data_dir).transform(
        read_table(spark, data_dir, "documents")
    )
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, keeping identical texts together."""
    text = frames.text_or_empty()
    doc_stats = frames.texts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (octet_length(text).cast("long") + BYTES_PER_RECORD).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    return assign_shards(doc_stats, SHARDS, col("text_hash"), col("size")).select(
        *("doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


TEXTS_WITHOUT_BOILERPLATE_SQL = rf"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT row_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM docs WHERE text <> '')
    )
),
spread AS (
    SELECT content, content <> '' AND count(DISTINCT source) >= {MIN_SITES} AS goes
    FROM lines GROUP BY content
)
SELECT any_value(doc_id) AS doc_id,
       CASE WHEN any_value(text) IS NOT NULL
            THEN coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), '')
       END AS text,
       count(line) AS n_lines,
       count(*) FILTER (goes) AS n_removed
FROM docs LEFT JOIN lines USING (row_id) LEFT JOIN spread USING (content)
GROUP BY row_id
"""


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return remove_boilerplate(docs).drop("source")


EXACT_COPIES_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept,
       text_sha256
FROM (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its duplicates, after normalising whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links (Jaccard 0.8, five-word shingles)."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


URL_VERDICTS_SQL = f"""
WITH rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(map(str, URL_RULES))}),
addresses AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using :data:`URL_RULES`. Pages that match no rule are allowed."""
    rules = create_small_dataframe(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rules).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the remaining bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences of up to 2,048 tokens, with each piece's ids and checksum."""
    pieces = pack_documents(docs, tokenizer_path(TOKENIZER), END_ID)
    return pieces.select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "tier", "step_id", "device", "ids"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_WORDS_SQL} AS words FROM documents
),
windows AS (
    SELECT item_id, words[first:first + 9] AS run
    FROM (
        SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS first
        FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0
    )
),
ahead AS (
    SELECT row_id, position,
           list(word) OVER (PARTITION BY row_id ORDER BY position
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM docs)
),
runs AS (
    SELECT row_id, position, next_words[1:n] AS run
    FROM ahead JOIN (SELECT DISTINCT len(run) AS n FROM windows) ON n <= len(next_words)
),
hits AS (
    SELECT row_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT row_id, item_id::VARCHAR AS item, unnest(range(position, position + len(run))) AS hit
        FROM runs JOIN windows USING (run)
    )
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_id)
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's matched words and benchmark items, based on word 10-gram overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
