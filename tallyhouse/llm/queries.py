"""Text processing jobs with their production settings, exposed as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import chat, imatch, language_id, toxicity
from tallyhouse.llm.conversation_repair import repair_conversations, build_repair_report
from tallyhouse.llm.corpus import doc_key_exprs, read_table
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.lexical_search import rank_documents
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.neighbours import document_ranges
from tallyhouse.llm.packing import tokenize_and_split, pack
from tallyhouse.llm.secret_scan import RULES, scan_secrets
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokenizing import Vocabulary
from tallyhouse.sources.scratch import new_scratch_path

TRAINING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
CONTEXT_TOKENS = 4096


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and near-duplicate group (Hamming distance up to 3)."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    fingerprint_hex = F.format_string("%016x", "fingerprint")
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "component_size"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secrets found in each document as counts and ``kind:start:end`` spans.

    The base spans cover the full match of every ``certain`` rule, and ``base_sha256`` is the digest of that list.
    ``spans`` also includes a ``live`` span for each value that looks real and belongs to a single owner. The
    ``source`` column is used as the owner, and each document counts as one of that owner's repositories.
    """
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"), owner="source", repository="doc_id"
    )
    kinds = [rule.kind for rule in RULES if rule.certain]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def build_span(kind: Column, start: Column, stop: Column) -> Column:
        order = F.array_position(F.lit([*kinds, "live"]), kind)
        label = F.concat_ws(":", kind, start, stop)
        return F.struct(
            start.alias("start"), order.alias("order"), label.alias("label")
        )

    match_spans = F.transform(
        filter_findings("kind", *kinds),
        lambda finding: build_span(finding.kind, finding.match_start, finding.stop),
    )
    base_spans = F.sort_array(match_spans)
    live_spans = F.transform(
        filter_findings("verdict", "live"),
        lambda finding: build_span(F.lit("live"), finding.start, finding.stop),
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(F.array_join(base_spans["label"], ","), 256).alias("base_sha256"),
        F.array_join(
            F.array_distinct(F.sort_array(F.concat(base_spans, live_spans))["label"]),
            ",",
        ).alias("spans"),
        F.size(F.array_distinct(live_spans["label"])).cast("bigint").alias("n_live"),
        F.size(F.array_distinct(filter_findings("verdict", "example")["start"]))
        .cast("bigint")
        .alias("n_example"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, read them back, and return each document's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.load(TRAINING_VOCABULARY, by_word=True)
    write_token_files(
        read_table(spark, data_dir, "documents"), path, vocabulary, end_id=2
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's I-Match fingerprint and its similarity to that of the document with the next id.

    Duplicate rows count as one document and produce one output row.
    """
    docs = read_table(spark, data_dir, "documents")
    fingerprints = imatch.fingerprint(
        docs.select("doc_id", *doc_key_exprs(), "text"), imatch.build_lexicon(docs)
    )
    return imatch.compare_neighbours(fingerprints, document_ranges(docs))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with loss spans, splitting long conversations into segments."""
    return chat.format_conversations(
        chat.with_text_part(read_table(spark, data_dir, "conversations"))
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, number of matched items and closest item."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    closest_match = F.get("matches", 0)
    return contamination.select(
        "doc_id",
        "contaminated",
        F.size(F.array_distinct("matches.item_id")).alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["edits"].alias("edits"),
        closest_match["matched_chars"].alias("matched_chars"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.score_documents(
        docs, train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text, dropping lines within edit distance 1 of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents"), max_edits=1)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum replacing its ids."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"))
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        capacity=SEQUENCE_TOKENS,
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), Vocabulary.load(COUNTING_VOCABULARY)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's errors, its cheapest repair's cost and audit trail, and the repaired turns' digest."""
    return build_repair_report(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, using a model trained on two thirds of the documents.

    The remaining third is flagged ``held_out``. ``rejected`` flags unreliable predictions.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=3, fold=1)
    return language_id.identify_languages(
        docs, language_id.train(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        "cross_entropy",
        "rejected",
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        top=50,
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on 80% of the labels, holding out the rest for evaluation."""
    return toxicity.train(toxicity.join_labels(docs, labels.filter(~_is_held_out())))


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize the documents and split their token ids into pieces that fit in a training sequence."""
    return tokenize_and_split(
        docs,
        Vocabulary.load(TRAINING_VOCABULARY, by_word=True),
        end_id=0,
        capacity=SEQUENCE_TOKENS,
    )


def _is_held_out(folds: int = 5, fold: int = 0) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
