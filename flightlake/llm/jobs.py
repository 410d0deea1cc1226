"""Corpus jobs over a folder of Parquet tables; each takes the session and the folder and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm import (
    collocations,
    decontamination,
    html,
    mixing,
    quality,
    repeats,
    secrets,
    sharding,
    simhash,
    toxicity,
    urls,
    vectors,
    whitening,
)

# A domain blocked but for one host and the top of the tree, and two languages of another.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
TOXIC = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """The part of ``parts`` that a document is in, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % parts


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", "n_chars"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rows = ", ".join(f"('{host}', '{path}', '{verdict}')" for host, path, verdict in URL_RULES)
    return urls.judge_urls(table(spark, folder, "pages"), spark.sql(f"SELECT * FROM VALUES {rows} AS t(host, path, verdict)"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; the second of three folds is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(3) == 1
    model = quality.fit_quality(docs, table(spark, folder, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def _toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(docs, table(spark, folder, "labels").where(fold(4) != 2))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, and its toxic sentences; the third of four folds is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, _toxicity_model(spark, docs, folder)).select(
        "doc_id",
        (fold(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
        "toxic_sentences",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    found = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mix_sources(table(spark, folder, "documents").select("doc_id", "text", "source")).select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        F.col("mix_taken").alias("taken"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes."""
    rows, _ = sharding.assign_shards(table(spark, folder, "documents"))
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere in strings of 200 bytes, and a digest of the rest."""
    return repeats.remove_repeats(table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product with every fiftieth one."""
    rows = vectors.whole_numbers(table(spark, folder, "embeddings"), "vec_id", "embedding")
    return vectors.top_products(rows, rows.where("id % 50 = 0"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return collocations.mine_collocations(table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the four directions of most variance, in standard deviations.

    ``deviation`` is null where it exceeds a long, as it can from some ten million vectors on.
    """
    return whitening.whitened_embeddings(table(spark, folder, "embeddings"), "vec_id", "embedding").select(
        F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", "explained", "identity_error",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, a digest of what the rules find, and all places."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.fit_secrets(docs))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_rule = F.filter("secrets", lambda s: s["kind"] != secrets.LEARNED)
    return found.select(
        "doc_id", *map(number, secrets.RULES), F.sha2(places(by_rule), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans")
    )


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.drop_toxic(docs, _toxicity_model(spark, docs, folder), TOXIC)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_leaks(docs, table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return sharding.shard_documents(docs)
