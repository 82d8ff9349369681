"""Predefined queries that run each operator on its full input table in a corpus directory.

Where plain DuckDB SQL can reproduce a result, or some of its columns exactly, the reference SQL follows the query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytables.llm import corpus
from skytables.llm.decontamination import (
    build_contamination_report,
    find_contaminated_passages,
)
from skytables.llm.inputs import repartition_if_small
from skytables.llm.jaccard_join import jaccard_join
from skytables.llm.keys import assign_document_keys
from skytables.llm.language_id import fit_language_model
from skytables.llm.lm_scoring import language_model_scores
from skytables.llm.mixing import word_count
from skytables.llm.positional_index import build_index
from skytables.llm.quality_rules import apply_cascade, plan_cascade
from skytables.llm.style_tree import build_style_trees, extract_main_text
from skytables.llm.vector_codes import compress_vectors
from skytables.llm.vectors import quantise
from skytables.plans.scratch import materialize

_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_SQL = r"'[^\x20\x09-\x0D]+'"
_KEYED_SQL = "(SELECT row_number() OVER (ORDER BY doc_id NULLS LAST, text) AS key, doc_id, text FROM documents)"


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.load(spark, data_dir, "documents")


def _classify_documents(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = repartition_if_small(docs).select(
        "doc_id", corpus.has_held_out_label().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled high quality."""
    score = corpus.train_quality_model(spark, data_dir).score("text")
    return _classify_documents(
        _load_documents(spark, data_dir), score, corpus.MIN_QUALITY
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled toxic."""
    score = corpus.train_toxicity_model(spark, data_dir).score("text")
    return _classify_documents(
        _load_documents(spark, data_dir), score, corpus.MIN_TOXICITY
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = corpus.load(spark, data_dir, "pages")
    texts = extract_main_text(pages, build_style_trees(pages))
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language spans with a model trained on 75% of the documents."""
    docs = repartition_if_small(_load_documents(spark, data_dir))
    held_out = corpus.in_fold(F.col("doc_id"), 4, 2)
    model = fit_language_model(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.identify("text").alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.spans"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    docs = _load_documents(spark, data_dir)
    results = repartition_if_small(docs).select(
        "doc_id", apply_cascade("text", plan_cascade(docs)).alias("verdict")
    )
    return results.select("doc_id", "verdict.*").drop("rejected_by")


TEXT_STATISTICS_SQL = f"""
WITH texts AS (SELECT key, doc_id, coalesce(text, '') AS text,
                      regexp_extract_all(coalesce(text, ''), {_WORD_SQL}) AS words FROM {_KEYED_SQL}),
words AS (SELECT key, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (SELECT key, place, list(word) OVER (PARTITION BY key ORDER BY place
                                                ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run FROM words),
repeats AS (SELECT key, place FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY key, run) > 1),
covered AS (SELECT key, count(DISTINCT place + step) AS n FROM repeats, range(8) steps(step) GROUP BY key),
lined AS (SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD_SQL})] AS lines
          FROM texts)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (key)"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, linking at Jaccard similarity >= 0.85 on 4-word shingles."""
    keyed = assign_document_keys(_load_documents(spark, data_dir))
    components = jaccard_join(
        keyed.rows, shingle_words=4, threshold=0.85, id_col="key"
    ).components()
    return keyed.with_ids(components, "key", "component_id").withColumnRenamed(
        "key", "doc_id"
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (SELECT key, doc_id, regexp_extract_all({_LOWER_SQL}, {_WORD_SQL}) AS words FROM {_KEYED_SQL}),
words AS (SELECT key, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (SELECT DISTINCT key, string_agg(word, ' ') OVER (PARTITION BY key ORDER BY place
                                                              ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
             FROM words QUALIFY place <= greatest(n - 3, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY key) AS size FROM shingles),
links AS (SELECT x.key AS a, y.key AS b FROM sized x JOIN sized y USING (shingle)
          GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))),
reach AS (SELECT key, doc_id, key AS other FROM texts UNION SELECT key, doc_id, b FROM reach JOIN links ON other = a)
SELECT reach.doc_id, (SELECT count(*) FROM shingles s WHERE s.key = reach.key) AS n_shingles,
       min(texts.doc_id) AS component_id
FROM reach JOIN texts ON other = texts.key GROUP BY reach.key, reach.doc_id"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, with its source's size and target."""
    docs = repartition_if_small(_load_documents(spark, data_dir))
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    copy_counts = corpus.build_mix_plan(doc_sizes, F.col("size")).with_copies(doc_sizes)
    return copy_counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


SOURCE_TARGETS_SQL = f"""
WITH sized AS (SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), {_WORD_SQL})) AS size FROM documents),
sources AS (SELECT source, sum(size)::BIGINT AS source_size,
                   [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
            FROM sized GROUP BY source),
levels AS (SELECT (1.5e0 * sum(source_size) OVER () - 2 * (sum(source_size) OVER fuller - source_size))
                  / (sum(weight) OVER () - sum(weight) OVER fuller + weight) AS level
           FROM sources WINDOW fuller AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
SELECT doc_id, size, source_size, least(2e0 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under self-attention and unigram models fit on 80% of the corpus."""
    scores = language_model_scores(
        _load_documents(spark, data_dir), lambda doc_id: ~corpus.in_fold(doc_id, 5, 1)
    )
    return scores.select(
        "doc_id",
        corpus.in_fold(F.col("doc_id"), 5, 1).alias("held_out"),
        *scores.columns[1:],
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarise the matching benchmark items."""
    keyed = assign_document_keys(_load_documents(spark, data_dir))
    index = build_index(keyed.rows, id_col="key")
    passages = find_contaminated_passages(
        index, corpus.load(spark, data_dir, "benchmark"), window=10
    )
    return keyed.with_ids(build_contamination_report(index, passages), "id").selectExpr(
        "id AS doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (SELECT is_item, id, row_number() OVER (ORDER BY is_item, id, text) AS row_no,
                      regexp_extract_all({_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
               FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
                     UNION ALL SELECT true, item_id, text FROM benchmark)),
words AS (SELECT is_item, id, row_no, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM texts),
runs AS (SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
         FROM words),
windows AS (SELECT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(n, 10)),
hits AS (SELECT row_no, item_id, unnest(range(place, place + width)) AS place
         FROM (SELECT row_no, place, width, run[1:width] AS run
               FROM runs, (SELECT DISTINCT len(run) AS width FROM windows) WHERE NOT is_item AND len(run) >= width)
         JOIN windows USING (run)),
totals AS (SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
           FROM hits GROUP BY row_no)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (row_no) WHERE NOT is_item"""


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-quantise each embedding to a 4-byte code, and report the squared error per row and per label."""
    embeddings = corpus.load(spark, data_dir, "embeddings").withColumn(
        "embedding", quantise("embedding", 1024)
    )
    codes, codebooks = compress_vectors(
        embeddings, n_parts=4, n_entries=256, n_rounds=4
    )
    return codes.selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "group_error AS label_error",
        f"'{codebooks.sha256}' AS codebooks_sha256",
    )


def _code_assignment_sql(codebooks_table: str) -> str:
    return f"""(
    SELECT row_no, vec_id, label, part, x, unnest(min(struct_pack(
        distance := (list_dot_product(x, x) - 2 * list_dot_product(x, y) + list_dot_product(y, y))::BIGINT, entry)))
    FROM parts JOIN {codebooks_table} USING (part) GROUP BY row_no, vec_id, label, part, x)"""


def _next_codebooks_sql(number: int) -> str:
    return f"""codebooks_{number + 1} AS MATERIALIZED (
    SELECT part, entry, coalesce(mean, y) AS y FROM codebooks_{number} LEFT JOIN (
        SELECT part, entry, list(mean ORDER BY place) AS mean
        FROM (SELECT part, entry, place, floor(sum(value) / count(*)) AS mean
              FROM (SELECT *, unnest(x) AS value, generate_subscripts(x, 1) AS place
                    FROM {_code_assignment_sql(f"codebooks_{number}")}) GROUP BY ALL)
        GROUP BY ALL) USING (part, entry))"""


EMBEDDING_CODES_SQL = f"""
WITH kept AS (SELECT vec_id, label, [floor(1024 * c::DOUBLE) FOR c IN embedding] AS whole,
                     row_number() OVER (ORDER BY vec_id, whole) - 1 AS row_no
              FROM embeddings WHERE len([c FOR c IN embedding IF isfinite(c)]) = len(embedding)),
parts AS MATERIALIZED (SELECT *, whole[part * len(whole) // 4 + 1:(part + 1) * len(whole) // 4] AS x
                       FROM kept, range(4) parts(part)),
codebooks_0 AS (SELECT part, row_no AS entry, x AS y FROM parts WHERE row_no < 256),
{", ".join(map(_next_codebooks_sql, range(4)))}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
       sum(error) OVER (PARTITION BY label)::BIGINT AS label_error,
       (SELECT sha256(string_agg(array_to_string(y::BIGINT[], ','), ',' ORDER BY part, entry)) FROM codebooks_4)
           AS codebooks_sha256
FROM {_code_assignment_sql("codebooks_4")} GROUP BY row_no, vec_id, label"""
