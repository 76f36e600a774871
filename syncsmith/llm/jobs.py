"""Jobs over the text tables of a folder: each applies one operator to a whole table.

``root`` holds ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality). Tokenizer files come from ``tokenizers``, a
folder that defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncsmith.llm import decontamination, filter_audit, fingerprints, main_text, middle_fill, near_duplicates, packing, quality, segmentation, sequence_files, shard_table
from syncsmith.session import new_run_dir
from syncsmith.sources.tables import read_table

SHARDS = [f"shard-{k:03d}" for k in range(64)]
END_OF_TEXT = 2
ACCEPTED = 0.3  # lowest quality score of a document that is kept
SAMPLES = 2


def tokenizer_file(name: str, tokenizers: str | None = None) -> bytes:
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page, without menus, adverts, comments and other parts of the site."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of each document, by word runs shared with others."""
    return near_duplicates.similar_documents(read_table(spark, root, "documents"))


def text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are."""
    found = fingerprints.edited_neighbours(read_table(spark, root, "documents"))
    return found.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("vector")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_vector")).alias("edited_fingerprint"), "near_edited", "near_next",
    )


def token_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token sequences and report what the files hold."""
    definition = tokenizer_file("word_bpe_49k.json").decode()
    folder = new_run_dir(spark, "sequences")
    files = sequence_files.write_sequences(read_table(spark, root, "documents"), definition, folder, END_OF_TEXT)
    return sequence_files.read_sequences(files).select(
        F.col("id").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def sampled_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Two distinct random encodings of each document, decoded again to show that nothing is lost."""
    docs, model = read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model")
    encoded = segmentation.encode_samples(docs, model, SAMPLES, decoded_column="text")
    return encoded.select(
        "doc_id", "rank", "log_prob", "log_inclusion", F.size("ids").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), F.sha2("text", 256).alias("text_sha256")
    )


def shard_placement(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document among 64."""
    return shard_table.place_on_shards(read_table(spark, root, "documents").select("doc_id", "source", "n_chars"), SHARDS)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many of their words."""
    found = decontamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def held_out(id_column: str = "doc_id"):
    """A fifth of all documents, by the checksum of their id, that is never learned from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, root: str) -> quality.AttentionModel:
    return quality.fit_quality(docs, read_table(spark, root, "labels").where(~held_out()))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document as a probability, and whether it is good enough to keep."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, docs, root)).drop("text")
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    packed = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json").decode(), end_id=0)
    return packed.withColumn("ids_crc32", F.crc32("ids")).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def middle_filling(spark: SparkSession, root: str) -> DataFrame:
    """All documents rearranged for fill-in-the-middle training, and restored to show that nothing is lost."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    marked = middle_fill.mark_middle(docs).drop("text")
    return middle_fill.restore_text(marked).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("document", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five common filters remove from the documents of each source, in every order."""
    return filter_audit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
