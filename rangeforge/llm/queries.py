"""The text operators applied to whole tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeforge.llm import centroid_clusters, embedding_dedup, line_dedup, line_quality, merkle_manifest, packing, personal_data, phrase_index, repeated_passages, section_tokens, simhash, web_archive, word_model
from rangeforge.llm.common import stored
from rangeforge.session import fresh_work_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _remainder(doc_id: str, n: int):
    return F.crc32(F.col(doc_id).cast("string")) % n


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; learn from labelled documents outside the held-out third."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(_remainder("doc_id", 3) != 1)
    scores = line_quality.score(docs, line_quality.train(docs, labels))
    held_out = (_remainder("doc_id", 3) == 1).alias("held_out")
    return scores.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that each document keeps when a repeated line stays only in its first document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    joined = docs.join(line_dedup.keep_bitmaps(docs), "doc_id", "left")
    return joined.select(
        "doc_id",
        F.regexp_count("text", F.lit("\n")).cast("long").alias("n_lines") + 1,
        F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
        F.sha2(line_dedup.kept_lines("text", "keep_bitmap").cast("binary"), 256).alias("kept_sha256"),
    ).toDF("doc_id", "n_lines", "n_dropped", "kept_sha256")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    found = phrase_index.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return phrase_index.overlap_report(found).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near_items",
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the first document of its near-duplicate group."""
    prints = simhash.fingerprints(_table(spark, tables_dir, "documents"))
    groups = simhash.near_duplicate_groups(prints)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into token sequences of at most 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(packing.token_pieces(_table(spark, tables_dir, "documents"), tokenizer))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return section_tokens.count_by_section(_table(spark, tables_dir, "documents"), ranks)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; one seventh of them is held out of training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder("doc_id", 7) == 2, F.lit(False))
    training = docs.where(~held_out)
    counts = stored(word_model.count_words(training), "word-counts")
    words = word_model.vocabulary(counts)
    scores = word_model.score(docs, counts, words, word_model.train(training, words))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(words.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers in every document."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    rank = F.array(*[F.lit(k) for k in personal_data.KINDS])
    every = F.transform(F.concat("base", "added"), lambda s: F.struct(s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")).cast("binary"), 256).alias("base_sha256"), joined(F.array_sort(every)).alias("spans"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 400-byte passages that occur more than once."""
    length = 400
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    joined = docs.join(repeated_passages.repeated_spans(docs, length), "doc_id", "left")
    return joined.mapInArrow(repeated_passages.removal(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors of one label, and the one vector kept of each group."""
    found = embedding_dedup.near_duplicates(_table(spark, tables_dir, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster after ten rounds with eight centroids, and how tight the clusters are."""
    found = centroid_clusters.cluster_vectors(_table(spark, tables_dir, "embeddings"))
    inertia = found.members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    total = sum(int(r["inertia"]) for r in inertia)
    names = [(r["cluster"], int(r["inertia"]), total, ",".join(map(str, found.centroids[r["cluster"]]))) for r in inertia]
    about = spark.createDataFrame(names, "cluster int, cluster_inertia long, inertia long, centroid string")
    digest = F.sha2(F.col("centroid").cast("binary"), 256).alias("centroid_sha256")
    return found.members.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A hash tree over all documents, checked against copies half of which lost their line breaks."""
    docs = _table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = merkle_manifest.record_hash([*fields, F.col("text")])
    tampered = F.when(_remainder("doc_id", 2) == 0, merkle_manifest.record_hash([*fields, F.replace("text", F.lit("\n"), F.lit(""))])).otherwise(leaf)
    found = merkle_manifest.manifest(docs.select("source", "doc_id", leaf.alias("leaf"), tampered.alias("offered")), "source", "doc_id")
    proof = F.sha2(F.lower(F.hex("proof")).cast("binary"), 256).alias("proof_sha256")
    return found.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back, with what each record holds."""
    pages = _table(spark, tables_dir, "pages")
    path = fresh_work_path(spark, "archives")
    web_archive.write_archives(web_archive.archive_records(pages, web_archive.shared_payloads(pages)), path)
    chunks = web_archive.read_chunks(spark, path, with_data=False).where("last")

    def page(name: str):
        return F.regexp_extract(name, "[0-9-]+", 0).try_cast("long")

    return chunks.select(page("record_id").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"), F.col("sha1_so_far").alias("payload_digest"), F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
