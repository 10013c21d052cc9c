"""Predefined queries that run each operator over a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from civiclake.llm import (
    jaccard_join,
    language,
    line_templates,
    main_text,
    mixing,
    packing,
    quality_rules,
    secret_scan,
    spot_signatures,
    toxicity,
)
from civiclake.llm.tables import read_documents, read_labels, read_web_pages
from civiclake.llm.tokens import Tokenizer
from civiclake.storage import materialize

# Minimum score to classify a document as toxic. Set low because false negatives cost more than false positives.
TOXICITY_THRESHOLD = 0.3

# Curated sources by domain. All other sources fall under the "web" domain.
DOMAINS = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "encyclopedia": ("src8",),
}

TRAINING_MIXTURE = mixing.MixtureConfig(
    weights={
        ("web",): 45,
        ("books",): 25,
        ("news",): 15,
        ("encyclopedia",): 15,
        ("*", "en"): 50,
        ("*", "de"): 18,
        ("*", "fr"): 18,
        ("*", "es"): 14,
    },
    share=0.8,
    max_epochs=2,
)


def with_domain_and_tokens(docs: DataFrame) -> DataFrame:
    """Add the `domain` and `n_tokens` columns required by the training mixture."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAINS.items()
    )
    return docs.withColumns(
        {
            "domain": coalesce(*domain_cases, lit("web")),
            "n_tokens": Tokenizer().count("text"),
        }
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's language and the supporting evidence. The text model is trained on all documents."""
    model = language.train_text_model(read_documents(spark, data_dir))
    return language.identify_languages(read_web_pages(spark, data_dir), model)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its pattern spans, and all its spans.

    Spans cover whole matches. Random tokens are included in the span list but not in the digest.
    """
    secrets = col("secrets")

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(secrets, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter(secrets, lambda span: span.kind != secret_scan.RANDOM.kind)
    return secret_scan.find_secrets(
        read_documents(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in secret_scan.PATTERNS),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(secrets).alias("spans"),
        count_spans(secret_scan.RANDOM.kind),
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    articles = main_text.extract_main_text(read_web_pages(spark, data_dir))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels for model evaluation."""
    docs = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train_toxicity(
        docs, read_labels(spark, data_dir).where(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture, returning one row per document for each epoch in which it is used."""
    enriched_docs = with_domain_and_tokens(read_documents(spark, data_dir))
    return mixing.sample_mixture(
        materialize(
            enriched_docs.select("doc_id", *TRAINING_MIXTURE.levels, "n_tokens")
        ),
        TRAINING_MIXTURE,
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, based on spot signatures."""
    return spot_signatures.matching_groups(read_documents(spark, data_dir))


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document sequences into padded batches of token ids."""
    return packing.pack_texts(read_documents(spark, data_dir), Tokenizer())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, keep/drop decision, posterior quality and the rules that flagged it."""
    metrics = materialize(
        quality_rules.measure(
            read_documents(spark, data_dir).select("doc_id", "text")
        ).drop("text")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_rules.score_quality(metrics).select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "flagged_by"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count at Jaccard similarity >= 0.85 on 4-word shingles."""
    return jaccard_join.find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def template_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with recurring template lines removed, along with the numbers of those lines."""
    return line_templates.drop_template_lines(
        read_documents(spark, data_dir)
    ).withColumn("n_chars", length("text").cast("long"))
