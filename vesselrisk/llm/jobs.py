"""One job per operator over the corpus tables of a folder; each takes (spark, tables) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vesselrisk.llm import (
    classifier, compression, neighbours, packing, pieces, prefixes, repeats, rules, sharding, simhash, tokencounts, tokenfiles, urls,
)
from vesselrisk.llm.digests import list_digests
from vesselrisk.llm.storage import corpus_table, new_folder, written

QUALITY_THRESHOLD = 0.3
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels no model may learn."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def quality_weights(spark: SparkSession, tables: str, docs: DataFrame):
    return classifier.fit_quality(docs, corpus_table(spark, tables, "labels").where(~held_out()))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document's quality with a model fitted on the labels that aren't held out."""
    docs = corpus_table(spark, tables, "documents")
    score = classifier.quality_score(docs, quality_weights(spark, tables, docs))
    return (docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")))


def judged_by_rules(signalled: DataFrame) -> DataFrame:
    """`signalled` (with `signals`) plus base_failed, good_probability and kept.

    Short texts and texts that mostly repeat themselves fail outright; the rules decide on the others.
    """
    voted = rules.rule_votes(signalled)
    n_words, n_repeat_words = F.col("signals.n_words"), F.col("signals.n_repeat_words")
    return (voted.withColumn("base_failed", (n_words < 50) | (100 * n_repeat_words > 50 * n_words))
            .withColumn("good_probability", rules.good_probability("votes", rules.fit_rules(voted)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5)))


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Signals of every document and whether the rules, weighed by their estimated accuracy, keep it."""
    docs = corpus_table(spark, tables, "documents")
    judged = judged_by_rules(written(docs.select("doc_id", rules.text_signals("text").alias("signals"))))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"signals.{c}" for c in counts], "base_failed", "kept", "good_probability")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group the documents whose SimHash fingerprints are linked within two bits."""
    return simhash.near_duplicates(corpus_table(spark, tables, "documents"), shingle=3, distance=2)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 13-word passages that an earlier document holds; count them and give a digest of the words left."""
    kept = repeats.remove_repeats(corpus_table(spark, tables, "documents"), window=13)
    words = F.array_join(F.array_remove(F.split(F.coalesce("text", F.lit("")), rules.SPACE + "+"), ""), " ")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 2048 tokens, with a digest of each piece's ids."""
    packed = packing.pack(corpus_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"), size=2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shuffle all documents into eight shards, and tell where each would go if there were nine."""
    record = F.col("record")
    found = sharding.shard(corpus_table(spark, tables, "documents"), shards=8)
    return found.select(
        record["doc_id"].alias("doc_id"), (F.coalesce(F.octet_length(record["text"]), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(record["text"], F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "slot", sharding.shard_of(record["doc_id"], 9).alias("grown_shard"))


def token_counts(spark: SparkSession, tables: str, limit: int = 2048) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a model's context."""
    docs = corpus_table(spark, tables, "documents")
    count = tokencounts.token_count(docs, tokenizer_file("word_bpe_49k.json"))
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def url_verdicts(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Allow or block every page by the url rules, or else by the trust that links carry to its host."""
    return urls.judge_urls(pages, links.union(urls.page_links(pages)), URL_RULES)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = corpus_table(spark, tables, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def sampled_segmentations(spark: SparkSession, tables: str) -> DataFrame:
    """One sampled segmentation of every document, and whether it decodes to the very same text."""
    cut = pieces.sampled_pieces(corpus_table(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return cut.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "lossless")


def compressed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of four bytes for all embeddings, how far each is from its vector, and the error per label."""
    coded, books = compression.compress_vectors(corpus_table(spark, tables, "embeddings"), "label")
    coded = written(coded.select(F.col("key").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "rest.label"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("of")), "left")
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def shared_prefixes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """What conversations have in common from their first turn on, with a digest of those that end at each node."""
    trie = prefixes.prefix_trie(turns, members)
    ended = list_digests(trie.ends, "node", "conv_id")
    return trie.nodes.join(ended, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents in key order, read the files back and give a digest of each document's ids."""
    path = new_folder(spark, "tokens")
    tokenfiles.write_token_ids(corpus_table(spark, tables, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return tokenfiles.read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
