"""Job entry points that run each operator on a data directory's full ``documents`` table with production settings."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.sql import with_columns, literal, to_aliased_columns
from tickerloom.llm import (
    credentials,
    decontamination,
    importance,
    jaccard,
    licenses,
    mixing,
    sharding,
    toxicity,
)
from tickerloom.llm.alignment import align_tokenizers
from tickerloom.llm.lexical_search import rank_documents
from tickerloom.llm.quality_rules import apply_quality_rules
from tickerloom.llm.repeats import remove_repeats
from tickerloom.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tickerloom.llm.token_files import (
    read_token_files,
    tokenizer_file,
    write_token_files,
)
from tickerloom.session import limit_arrow_batches
from tickerloom.sources.outputs import OutputFolder

NUM_SHARDS = 16
EOS_TOKEN_ID = 1
TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# License notices whose exact matches are counted separately.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def schedule_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave the sources so that none dominates, and flag the documents included in the mixture."""
    return mixing.mix_sources(_read_documents(spark, data_dir))


def pack_tokens(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as bit-packed token files, then read them back to return each document's offset and checksum."""
    tokens_dir = OutputFolder(spark, output_dir).path("tokens")
    write_token_files(
        _read_documents(spark, data_dir),
        tokens_dir,
        tokenizer_file(TOKENIZER),
        EOS_TOKEN_ID,
        by_word=True,
    )
    return read_token_files(spark, tokens_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions, and count exact matches of ``BASE_NOTICES``.

    ``first_word`` and ``last_word`` are the starting word indices of the first and last of those matches. ``score``
    is the best match score across all notices, or 0 if nothing matches.
    """
    is_base = f"m.edits = 0 AND m.notice IN ({', '.join(map(literal, BASE_NOTICES))})"
    matches_df = with_columns(
        licenses.find_licenses(_read_documents(spark, data_dir)),
        base=f"filter(matches, m -> {is_base})",
    )
    summary_cols = to_aliased_columns(
        n_base="bigint(size(base))",
        first_word="array_min(base.word)",
        last_word="array_max(base.word)",
        base_labels="array_join(sort_array(array_distinct(base.label)), ',')",
        labels="array_join(sort_array(array_distinct(matches.label)), ',')",
        score="coalesce(array_max(matches.score), 0D)",
    )
    return matches_df.select("doc_id", "n_words", *summary_cols)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with per-rule counts and a digest of rule-matched spans."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
        for kind in credentials.RULE_KINDS
    }
    rule_spans = f"filter(spans, s -> s.kind IN ({', '.join(map(literal, credentials.RULE_KINDS))}))"
    summary_cols = to_aliased_columns(
        **count_exprs,
        base_sha256=f"sha2({format_spans_sql(rule_spans)}, 256)",
        spans=format_spans_sql("spans"),
    )
    return credentials.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id", *summary_cols
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from the ``benchmark`` table."""
    return decontamination.find_leaks(
        _read_documents(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Fit a severity model on the labeled documents in a data directory."""
    return toxicity.fit_severity_model(
        _read_documents(spark, data_dir), LABELS.read(spark, data_dir)
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on ``labels`` and return each document's expected severity and classification."""
    return toxicity.grade_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus, in ID order, into ``NUM_SHARDS`` shards of roughly equal byte size.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would move every boundary.
    """
    sharded_df = sharding.assign_shards(_read_documents(spark, data_dir), NUM_SHARDS)
    annotated_df = with_columns(sharded_df, law="'bytes'", grown_shard="int(NULL)")
    return annotated_df.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "capacity",
    )


def resample_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents that resemble the highly rated ones, at a rate equal to the fraction labeled good."""
    return importance.resample_by_importance(
        _read_documents(spark, data_dir), LABELS.read(spark, data_dir)
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard.jaccard_join(_read_documents(spark, data_dir))


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and apply per-language thresholds calibrated on ``labels``."""
    quality_df = apply_quality_rules(
        _read_documents(spark, data_dir), LABELS.read(spark, data_dir)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.selectExpr(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each ``benchmark`` item."""
    return rank_documents(
        _read_documents(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated passages of 35 or more words and return a digest of each document's remaining words."""
    normalized_text = (
        r"trim(regexp_replace(text, r'[\x20\x09-\x0D]{2,}|[\x09-\x0D]', ' '))"
    )
    digest_cols = to_aliased_columns(kept_sha256=f"sha2({normalized_text}, 256)")
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", *digest_cols
    )


def align_tokens(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across the two ``ALIGNED_TOKENIZERS`` and score how common its alignments are.

    If ``output_dir`` is set, the mapping between the two vocabularies is written there as ``id_pairs``.
    """
    digest_expr = "IF(groups = '', '', sha2(groups, 256))"
    tokenizer_paths = map(tokenizer_file, ALIGNED_TOKENIZERS)
    alignment = align_tokenizers(
        _read_documents(spark, data_dir),
        *tokenizer_paths,
        keep=digest_expr,
        by_word=True,
    )
    if output_dir:
        OutputFolder(spark, output_dir).save("id_pairs", alignment.id_pairs)
    return alignment.documents.withColumnRenamed("groups", "groups_sha256")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batches(spark)
    return DOCUMENTS.read(spark, data_dir)
