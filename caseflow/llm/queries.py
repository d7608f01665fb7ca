"""Each operation of this package on the standard tables, at production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.llm import toxicity
from caseflow.llm.concatenation import concatenate
from caseflow.llm.divergence import audit_sources
from caseflow.llm.fill_in_middle import fill_in_middle, original_text
from caseflow.llm.fuzzy_hash import with_next
from caseflow.llm.html_text import PageModel, extract_text, labelled_pages
from caseflow.llm.lattice import score_texts
from caseflow.llm.mixing import mix
from caseflow.llm.packing import join_pieces, pack
from caseflow.llm.simhash import near_duplicates
from caseflow.llm.substrings import remove_repeats
from caseflow.llm.token_store import find_documents, read_ids, write_store
from caseflow.llm.tokens import token_pieces, tokenizer_path
from caseflow.llm.vectors import near_vectors
from caseflow.session import work_path
from caseflow.sinks.files import materialize

#: Tokens of a training row.
SEQUENCE_TOKENS = 4096
#: Words of a SimHash shingle, and the most bits by which near duplicates differ.
SHINGLE_WORDS, SIMHASH_BITS = 4, 4
#: Words of a repeated passage.
PASSAGE_WORDS = 13
#: Least cosine of near-duplicate vectors.
NEAR_COSINE = 0.98
#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Tokens of the rows into which concatenated documents are cut.
CONCATENATED_TOKENS = 2048

#: What ``source_divergence`` returns.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (
    SELECT lang, term, count(*)::HUGEINT AS c FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
langs AS (SELECT lang, sum(c) AS n, count(*) AS v FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS c FROM words GROUP BY ALL),
filled AS (
    SELECT g.lang, g.source, k.term, coalesce(c.c, 0) AS c, k.c AS lang_c
    FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)),
sizes AS (SELECT lang, source, sum(c) AS n FROM filled GROUP BY ALL),
shares AS (
    SELECT lang, source, term, c, 1 + 1000000000 * (c + 5) // (s.n + 5 * v) AS p,
           1 + 1000000000 * (lang_c + 5) // (l.n + 5 * v) AS q
    FROM filled JOIN sizes s USING (lang, source) JOIN langs l USING (lang)),
sums AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) WHERE a.source <> b.source GROUP BY ALL),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE c > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""

#: What ``rearranged_documents`` returns.
REARRANGED_DOCUMENTS_SQL = r"""
WITH units AS (
    SELECT doc_id, coalesce(text, '') AS text, sha256('42:' || doc_id) AS h,
           regexp_extract_all(coalesce(text, ''), '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS u
    FROM documents),
draws AS (
    SELECT *, len(u) AS n, ('0x' || h[1:8])::BIGINT % (len(u) + 1) AS h1, ('0x' || h[9:16])::BIGINT % (len(u) + 1) AS h2,
           ('0x' || h[17:24])::BIGINT % 100 AS h3, ('0x' || h[25:32])::BIGINT % 100 AS h4
    FROM units),
parts AS (
    SELECT doc_id, text, n,
           CASE WHEN text = '' OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>') OR h3 >= 50
                THEN 'plain' WHEN h4 < 80 THEN 'spm' ELSE 'psm' END AS form,
           array_to_string(u[:least(h1, h2)], '') AS prefix,
           array_to_string(u[least(h1, h2) + 1:greatest(h1, h2)], '') AS middle,
           array_to_string(u[greatest(h1, h2) + 1:], '') AS suffix
    FROM draws)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def pack_texts(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = 1) -> DataFrame:
    """All documents' tokens in rows of at most ``capacity``, each with the pieces of documents it holds."""
    return join_pieces(pack(token_pieces(docs, tokenizer_path(), end_id, capacity, compact=True), capacity))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into as few rows of 4096 tokens as the method can: place and checksum of each piece."""
    def place(piece: Column) -> Column:
        ids = F.substring("ids", (piece["offset"] * 4 + 1).cast("int"), (piece["length"] * 4).cast("int"))
        return F.struct(*(piece[c].alias(c) for c in ("doc_id", "piece", "start", "length")),
                        F.crc32(ids).alias("ids_crc32"), F.col("sequence_id"), piece["offset"].alias("offset"))

    return pack_texts(_table(spark, tables, "documents")).select(F.inline(F.transform("pieces", place)))


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(_table(spark, tables, "documents"), SHINGLE_WORDS, SIMHASH_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """All documents written to a token store and read back through its index: place, size and checksum."""
    docs = _table(spark, tables, "documents")
    path = work_path(spark, "token-store")
    write_store(docs, path, tokenizer_path(), end_id=2)
    turn = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id")) - 1
    keys = docs.select(F.col("doc_id").alias("key"), turn.alias("turn"))
    return read_ids(path, find_documents(spark, path, keys)).select(
        F.col("key").alias("doc_id"), "start", F.col("length").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mixed = mix(_table(spark, tables, "documents"), SOURCE_WEIGHTS)
    return (mixed.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "source", "copies", "position"))


def without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words each document loses to passages of earlier documents, and a checksum of those it keeps."""
    found = remove_repeats(_table(spark, tables, "documents").select("doc_id", "text"), PASSAGE_WORDS, keep_layout=False)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings with the same label."""
    return near_vectors(_table(spark, tables, "embeddings"), NEAR_COSINE)


def edit_tolerant_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents, and how alike each is to an edited copy and to the next document."""
    return with_next(_table(spark, tables, "documents"))


def fold_of(key: str, folds: int) -> Column:
    """Fold of a row by the checksum of its key, for holding out rows."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def toxicity_lexicon(spark: SparkSession, tables: str) -> toxicity.Lexicon:
    """The lexicon learned from the labelled documents outside the held-out fold."""
    labels = _table(spark, tables, "labels").where(fold_of("doc_id", 3) != 1)
    return toxicity.fit(_table(spark, tables, "documents"), labels)


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold_of("doc_id", 3) == 1, F.lit(False))
    return toxicity.score(docs, toxicity_lexicon(spark, tables)).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def main_page_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    found = extract_text(_table(spark, tables, "pages"), PageModel(labelled_pages()))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def text_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document under a model of those outside the held-out fold."""
    found = score_texts(_table(spark, tables, "documents"), fold_of("doc_id", 7) != 2, tokenizer_path("piece_bpe_32k.model"),
                        kind="lang")
    return found.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def concatenated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents laid end to end and cut into rows of 2048 tokens: place and checksum of each piece."""
    def place(piece: Column) -> Column:
        ids = F.substring("ids", (piece["offset"] * 4 + 1).cast("int"), (piece["length"] * 4).cast("int"))
        return F.struct(*(piece[c].alias(c) for c in ("doc_id", "start", "length")), F.crc32(ids).alias("ids_crc32"),
                        piece["doc_tokens"].alias("doc_tokens"), F.col("sequence_id"), piece["offset"].alias("offset"))

    rows = concatenate(_table(spark, tables, "documents"), tokenizer_path("byte_bpe_50k.json"), CONCATENATED_TOKENS, end_id=1)
    return rows.select(F.inline(F.transform("pieces", place)))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How the words of each source differ from those of the other sources and of its language."""
    return audit_sources(_table(spark, tables, "documents"))


def rearranged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents prepared for filling in a middle: form, lengths, and checksums of the result and of the text got back."""
    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    found = fill_in_middle(_table(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                        digest(F.col("text")).alias("output_sha256"),
                        digest(original_text(F.col("text"), F.col("form"))).alias("restored_sha256"))


def accepted_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``docs`` without those that the lexicon learned from the labels in ``tables`` finds toxic."""
    scored = toxicity.score(docs, toxicity_lexicon(spark, tables))
    return scored.where("predicted = 0").select(*docs.columns)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; rows without an id stay.

    Of rows that repeat the id of the one that stays, one stays.
    """
    found = near_duplicates(docs, SHINGLE_WORDS, SIMHASH_BITS).where("doc_id is not null")
    # Ids none of whose rows lead a group.
    gone = found.groupBy("doc_id").agg(F.min(F.col("component_id")).alias("low"), F.max("component_id").alias("high"),
                                       F.count("*").alias("rows"))
    gone = materialize(gone, "simhash-groups")
    kept = docs.join(gone.where("high < doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    if gone.where("rows > 1 and high = doc_id").limit(1).count():
        kept = kept.where("doc_id is null").union(kept.where("doc_id is not null").dropDuplicates(["doc_id"]))
    return kept


def first_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that documents with smaller ids hold; texts left empty by that go."""
    found = remove_repeats(docs, PASSAGE_WORDS)
    return found.where("n_removed = 0 or n_removed < n_words").select(*docs.columns)


def mixed_texts(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` as often as the mix of their sources takes them; any other columns pass through."""
    mixed = mix(docs, SOURCE_WEIGHTS).where("copies > 0").select("doc_id", "source", "text_hash", "copies")
    # Each row travels as one value, so no column of the documents can clash with the mix's own.
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row")).alias("d")
    same = (F.col("d.row.doc_id").eqNullSafe(F.col("m.doc_id")) & F.col("d.row.source").eqNullSafe(F.col("m.source"))
            & (F.xxhash64("d.row.text") == F.col("m.text_hash")))
    return (rows.join(mixed.alias("m"), same)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
