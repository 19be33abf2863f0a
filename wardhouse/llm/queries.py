"""The corpus operators applied to whole tables, each returning a digest of its result.

Every function takes a session and the folder of the tables.  Texts, spans,
records and token ids stay in the operators' own results; what is returned
here are ids, counts, verdicts and checksums, which compare runs cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm import alignment, bpe, chat, decontaminate, host_quality, jaccard_join, language, licenses, pii, pu_quality, sharding, warc, whitening
from wardhouse.llm.tables import read, staged
from wardhouse.sources.io import new_run_dir

SHARDS = 8
#: Documents in this fourth of all, by checksum of their id, are kept from learning.
HELD_OUT = 2
GOOD_SCORE = 0.7
VOCABULARY, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def vocabulary_path() -> str:
    """The byte-level BPE file in the folder of tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into 8 shards of near equal bytes, tokens and rows."""
    docs = read(spark, folder, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.pack_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "tokens")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it and its host pass."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    return host_quality.judged(docs).select("doc_id", *host_quality.MEASURES, "base_failed", "kept")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with checksums of its ids and of the text decoded from them."""
    return bpe.round_trip(read(spark, folder, "documents").select("doc_id", "text"), vocabulary_path()).drop("text")


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates each document is in, and how many documents are similar to it."""
    return jaccard_join.near_duplicates(read(spark, folder, "documents"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    found = pii.personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    base = F.col("base_spans")
    return found.select(
        "doc_id", *(pii.count_of(base, kind).alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(pii.written(base), 256).alias("base_sha256"), pii.written(F.col("spans")).alias("spans"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with a licence text or notice, one row per licence found."""
    found = licenses.licenses(read(spark, folder, "documents").select("doc_id", "text"))
    # The outer form: the other one adds a filter that scans every text a second time.
    return found.select("doc_id", F.inline_outer("licenses")).where("license is not null")


def _held_out(doc_id: Column) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == HELD_OUT


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from trusted good documents and unlabelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    learnt = docs.where(~_held_out(F.col("doc_id")))
    good = read(spark, folder, "labels").where("quality = 1").where(~_held_out(F.col("doc_id")))
    model = pu_quality.trained(learnt, good)
    return pu_quality.scored(docs, model).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def render_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the side of each participant: size, share to learn from, and checksums of the text and its masks."""
    seen = chat.perspectives(read(spark, folder, "conversations"))
    learnt = F.aggregate("masks", F.lit(0), lambda n, m: n + m["end"] - m["start"])
    places = F.array_join(F.transform("masks", lambda m: F.concat_ws(":", m["start"].cast("string"), m["end"].cast("string"))), ",")
    return seen.select("conv_id", "speaker", "part", "n_turns", F.length("rendered").alias("n_chars"), learnt.alias("n_learnt_chars"), F.sha2("rendered", 256).alias("rendered_sha256"),
                       F.sha2(places, 256).alias("masks_sha256"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives and read back, without their payloads."""
    archive = new_run_dir(spark, "archive")
    warc.write(read(spark, folder, "pages"), archive)
    return warc.read(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how many of its words differ."""
    return decontaminate.leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


#: Components returned per vector, and the fixed-point form of vectors, whose sums are exact.
COMPONENTS, UNIT, OFFSET = 8, 1024, 100_000


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every sound vector on the leading components of all, scaled to variance 1, one row per component."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    fixed = F.transform("embedding", lambda c: F.floor(UNIT * c.cast("double")) + OFFSET)
    vectors = read(spark, folder, "embeddings").where(usable).select("vec_id", fixed.alias("x"))
    model = whitening.fitted(vectors, "x")
    rows = staged(whitening.whitened(vectors, model, COMPONENTS, "x"), "whitened")
    sums = rows.select(F.posexplode("x").alias("at", "v")).groupBy("at").agg(F.count("v").alias("n"), F.sum("v").alias("s"))
    # One row each: as many sums as a vector has entries, and one figure for how far the result is from white.
    totals = sums.agg(F.max("n").alias("n"), F.transform(F.array_sort(F.collect_list(F.struct("at", "s"))), lambda t: t["s"]).alias("sums"))
    parts = range(0 if model is None else int((model.variances[:COMPONENTS] > whitening.NEGLIGIBLE * model.total).sum()))
    w = F.col("whitened")
    off = [F.abs(F.covar_pop(w[i], w[j]) - int(i == j)) for i in parts for j in parts if i <= j]
    error = rows.agg(F.greatest(F.lit(0.0), F.lit(0.0), *off).alias("identity_error"))
    deviation = F.aggregate(F.zip_with("x", "sums", lambda x, s: F.col("n") * x - s), F.lit(0).cast("long"), lambda a, d: a + d * d)
    shares = [] if model is None else (model.variances[:COMPONENTS] / (model.total or 1)).tolist()
    return (
        rows.crossJoin(F.broadcast(totals)).crossJoin(F.broadcast(error))
        .select("vec_id", "n", deviation.alias("deviation"), "identity_error", F.posexplode("whitened").alias("at", "whitened"))
        .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
                F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("at")).alias("explained"), "identity_error"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are in the whole corpus."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (VOCABULARY, PIECES)]
    found = alignment.aligned(read(spark, folder, "documents").select("doc_id", "text"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256")).join(alignment.scored(found), "doc_id")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that aren't held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    network = language.trained(docs.where(~_held_out(F.col("doc_id"))))
    return language.identified(docs.select("doc_id", "text"), network).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
